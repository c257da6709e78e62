"""Corpus operators against brute force, exact round trips and odd rows. All texts here are made up."""

import base64
import collections
import os
import random
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from cardinal.llm import (decontaminate, encoders, licences, main_text, mixing, near_dedup, quality, quoted_threads,
                          sharding, token_counts, token_files)
from cardinal.llm.texts import slices
from cardinal.session import new_run_dir

ODD = [None, "", " ", "\n\n", "one", "One two", "a  b  c \n d", "é ß 中文 😀 <|endoftext|>", "x " * 30000, "same words here", "same words here",
       "SAME words\there", "..."]
DOCS = "doc_id long, text string, lang string, source string, n_chars int, count long"


def prose(seed, words=120):
    rng = random.Random(seed)
    return " ".join(rng.choice(["stone", "river", "walks", "under", "bright", "seven", "maps", "Lisbon,"]) + str(rng.randrange(40))
                    for _ in range(words))


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, None if i % 3 else "en", None, None, 1) for i, t in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[9], (None, "no id at all", "en", "s", 1, 1)], DOCS).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(texts):
    """Smallest reachable id by comparing all pairs."""
    sets, label = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 75 * len(sets[a] | sets[b]) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


def test_near_duplicates_match_all_pairs(spark):
    rng, texts = random.Random(5), {}
    for base in range(6):
        words = prose(base).split()
        for copy in range(12):  # from exact copies to texts on either side of the limit
            edited = list(words)
            for at in rng.sample(range(len(words)), copy // 2):
                edited[at] = f"edit{rng.randrange(10**6)}"
            texts[len(texts)] = " ".join(edited)
    rows = near_dedup.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == components(texts)
    assert {r.doc_id: r.n_shingles for r in rows} == {i: len(shingles(t)) for i, t in texts.items()}


def test_many_short_texts_are_compared_in_small_blocks(spark, monkeypatch):
    compare = near_dedup._block_links

    def small(block):
        assert block.num_rows <= 30
        return compare(block)

    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 10, raising=False)
    monkeypatch.setattr(near_dedup, "_block_links", small)
    common = prose(3, 80)
    texts = {i: f"{common} {prose(100 + i // 2, 14)}" + " more" * (i % 2) for i in range(48)}
    rows = near_dedup.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == components(texts)
    assert len({r.component_id for r in rows}) == 24


@pytest.mark.parametrize("count", range(1, 6))
def test_slices_of_a_few_words_in_all(count):
    import pyarrow as pa

    words = ["stone", "river", "walks", "under", "maps"][:count]
    for texts in ([" ".join(words)], words):
        (_, part), = slices(pa.array(texts))
        assert [len(s) for s in part.shingle_sets()] == [1] * len(texts)
        assert part.windows(5, fold=False)[1].sum() == (count == 5 and len(texts) == 1)


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    rows = near_dedup.near_duplicates(odd_docs).collect()
    assert len(rows) == len(ODD) + 2
    got = {r.doc_id: (r.component_id, r.kept) for r in rows}
    assert got[0] == (0, True) and got[1] == (1, True) and got[11] == (9, False) and got[None] == (None, True)
    assert near_dedup.near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_lookup_equals_the_library(name):
    import pyarrow as pa

    texts = [t or "" for t in ODD] + ["a   b", "a\n \n b", " .. a ", "don't 's x", " em  ", prose(1)]
    encoder = encoders.encoder(encoders.tokenizer_path(name))
    for first, part in slices(pa.array(texts)):
        ids, bounds = encoder.encode(part)
        for i in range(part.count):
            assert ids[bounds[i]:bounds[i + 1]].tolist() == encoder.encode_text(texts[first + i])


def test_token_counts_come_from_the_cache(spark, odd_docs, no_docs):
    cache, path = new_run_dir(spark, "cache"), encoders.tokenizer_path("byte_bpe_50k.json")
    rows = token_counts.count_tokens(odd_docs, path, cache).collect()
    encode = encoders.encoder(path).encode_text
    assert sorted((r.n_bytes, r.n_tokens) for r in rows) == sorted(
        (len((r.text or "").encode()), len(encode(r.text or ""))) for r in odd_docs.collect())
    stored = spark.read.parquet(cache).count()
    assert spark.read.parquet(cache).distinct().count() == len({t or "" for t in ODD}) + 1
    token_counts.count_tokens(odd_docs, path, cache).collect()
    assert spark.read.parquet(cache).count() == stored
    assert token_counts.count_tokens(no_docs, path, cache).count() == 0


def test_packed_numbers_round_trip():
    numbers = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    rows = [numbers[:count] for count in range(len(numbers) + 1)]
    joined, counts = np.concatenate(rows), np.array([len(row) for row in rows])
    control, data = (column.to_pylist() for column in token_files.pack(joined, counts))
    assert token_files.unpack(b"".join(control), b"".join(data), counts).tolist() == joined.tolist()
    for row, own_control, own_data in zip(rows, control, data):
        assert token_files.unpack(own_control, own_data, np.array([len(row)])).tolist() == row.tolist()


def test_forgotten_words_are_encoded_again(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(encoders, "KEPT_NUMBERS", 20)
    encoder = encoders.VocabularyEncoder(encoders.tokenizer_path("word_bpe_49k.json"))
    for text in (prose(1), prose(2), prose(1)):
        (_, part), = slices(pa.array([text]))
        assert encoder.encode(part)[0].tolist() == encoder.encode_text(text)


def test_token_files_round_trip(spark, odd_docs, no_docs):
    path, vocabulary = new_run_dir(spark, "files"), encoders.tokenizer_path("word_bpe_49k.json")
    token_files.write_token_files(odd_docs, vocabulary, path)
    encode, at, want = encoders.encoder(vocabulary).encode_text, 0, []
    for r in sorted(odd_docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0)):
        ids = np.array([*encode(r.text or ""), token_files.END], "<u4")
        want.append((r.doc_id, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    assert collections.Counter(map(tuple, token_files.read_token_files(spark, path).collect())) == collections.Counter(want)
    token_files.write_token_files(no_docs, vocabulary, f"{path}-none")
    assert token_files.read_token_files(spark, f"{path}-none").count() == 0


def test_shards_keep_their_rows_when_one_is_added(spark, no_docs):
    path = new_run_dir(spark, "shards")
    docs = spark.range(3000).selectExpr("id AS doc_id", "'t' AS text").union(
        spark.createDataFrame([(None, None), (5, "t")], "doc_id long, text string"))
    sharding.write_shards(docs, 7, path)
    rows = sharding.read_shards(spark, path).collect()
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r.slot)
        assert r.grown_shard in (r["shard"], 7)
    assert len(rows) == 3002 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) < 1.25 * min(map(len, slots.values()))
    sharding.write_shards(no_docs, 7, f"{path}-none")


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    page = ("<body><header>Top</header><div class='cookie-notice'>We use cookies</div><div class=wrap><div class='post-{}'>"
            "<h1>T &amp; x</h1><p class=lead>Long   text\nhere.<p>More of it<br>now<ul><li>one</ul></div>"
            "<div id=comments><article><p>I like it so very much</article></div></div><form><p>Mail</form></body>")
    rows = [(1, "http://a.org/1", page.format(1), 0), (2, "http://a.org/2", page.format(22), 0), (3, None, None, 0),
            (4, "x", "", 0), (5, "http://b.org", "plain &lt;text", 0), (5, "http://b.org", "plain &lt;text", 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, path int")
    got = sorted((r.page_id, r.text, r.n_chars) for r in main_text.main_text(pages).collect())
    text = "T & x\nLong text here.\nMore of it now\none"
    assert got == [(1, text, len(text)), (2, text, len(text)), (3, "", 0), (4, "", 0), *[(5, "plain <text", 11)] * 2]
    assert main_text.main_text(pages.limit(0)).count() == 0


def test_main_text_of_a_host_with_two_templates(spark):
    """The pages are made up."""
    def page(i):
        text = f"<p>{prose(i, 80)}</p>"
        return f"<html><body><div>{text}</div></body></html>" if i % 10 else \
            f"<html><body><div><p>A short box.</p></div><article>{text}</article></body></html>"

    pages = spark.createDataFrame([(i, f"http://two.example/{i}", page(i)) for i in range(1, 31)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in main_text.main_text(pages).collect()} == {i: prose(i, 80) for i in range(1, 31)}


@pytest.mark.parametrize("classes", ["post category-social", "post tag-search", "hentry comment-open", "type-post ad-free", ""])
def test_articles_keep_their_text_whatever_their_categories(classes):
    """The page is made up."""
    text, reply = prose(1, 60), prose(2, 300)
    page = (f"<html><body class='has-sidebar'><nav>Menu</nav><div class='layout sidebar-left'><div class=ad>{prose(3, 9)}</div><article class='{classes}'>"
            f"<h1>Title</h1><p>{text}</p><p>More <span class='advert-box'>buy <span>this</span></span>to read</p><p>The end</p></article>"
            f"<div class='sidebar'>{prose(4, 9)}</div><ol class='comment-list'><li><article class='comment-body'><p>{reply}</p></article></ol></div></body></html>")
    assert main_text.extract(page, []) == f"Title\n{text}\nMore to read\nThe end"
    assert main_text.extract(page, [main_text.best_path(page)]) == f"Title\n{text}\nMore to read\nThe end"


def test_main_text_of_random_pages():
    """Made-up trees of elements against a walk over the same tree: dropped elements go with all they hold."""
    rng = random.Random(8)

    def grow(depth):
        if not depth or rng.random() < 0.3:
            return prose(rng.random(), rng.randrange(1, 30))
        kind = rng.choice(["div", "div", "section", "p", "nav", "form", "div class=advert", "div id='reader-comments'", "div class='row 7'"])
        return kind, [grow(depth - 1) for _ in range(rng.randrange(1, 5) if kind != "p" else 1)] if kind != "p" else [prose(rng.random(), 9)]

    def markup(node):
        return f"<b>{node}</b>" if isinstance(node, str) else f"<{node[0]}>{''.join(map(markup, node[1]))}</{node[0].split()[0]}>"

    def walk(node, lines):
        """Texts side by side are one block; an element ends it."""
        if isinstance(node, str):
            lines[-1] += node
        elif node[0] in ("div", "section", "p", "div class='row 7'"):
            lines.append("")
            for child in node[1]:
                walk(child, lines)
            lines.append("")
        else:
            lines.append("")
        return lines

    for _ in range(200):
        tree = ("article", [(("div"), [grow(4) for _ in range(4)]), ("p", [prose(5, 400)])])
        lines = [line for child in tree[1] for line in walk(child, [""]) if line]
        assert main_text.extract(f"<html><body>{markup(tree)}</body></html>", []) == "\n".join(lines)


def test_deeply_nested_pages_take_little_memory_and_time():
    import tracemalloc

    page = "<div class=x>word " * 50_000 + "</b></section></div>" * 50_000
    tracemalloc.start()
    main_text.extract(page, [])
    assert tracemalloc.get_traced_memory()[1] < 100 << 20
    tracemalloc.stop()


def test_licence_phrases(spark, no_docs):
    rows = [(1, "Under the MIT license; cc-by-nc. under the mit license"), (2, None), (3, "mit license the under"), (4, "..."),
            (5, "This work is licensed under the GNU General Public License, version 3."), (None, "CC BY NC")]
    got = {r.doc_id: tuple(r)[1:7] for r in licences.licence_scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (11, 3, 0, 7, "cc-by-nc,mit", "cc-by-nc,mit"), 2: (0, 0, None, None, "", ""), 3: (4, 0, None, None, "", ""),
                   4: (0, 0, None, None, "", ""), 5: (12, 0, None, None, "", "gpl-3"), None: (3, 1, 0, 0, "cc-by-nc", "cc-by-nc")}
    assert licences.licence_scan(no_docs).count() == 0


def test_leaks_with_edits_are_found_and_clean_texts_left_alone(spark, odd_docs):
    passage, other = prose(90, 25), prose(91, 25)
    edited = passage[:40] + "zz" + passage[43:100] + passage[102:]
    docs = spark.createDataFrame([(1, prose(2) + passage.upper() + prose(3)), (2, edited), (3, prose(4)), (4, None), (5, passage[:90])],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(7, passage), (8, other), (9, None), (10, "short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.start, r.edits) for r in decontaminate.benchmark_leaks(docs, items).collect()}
    assert set(got) == {(1, 7), (2, 7)} and got[1, 7] == (len(prose(2)), 0) and got[2, 7][1] <= 5
    assert decontaminate.benchmark_leaks(odd_docs, items).count() == decontaminate.benchmark_leaks(docs, items.limit(0)).count() == 0


def test_quality_rejects_symbol_runs_and_keeps_prose(spark, odd_docs, no_docs):
    junk = {i: " ".join(w + "%%%$$$"[:4] for w in prose(i, 110).split()) for i in range(900, 905)}
    texts = {**{i: prose(i, 200) for i in range(90)}, **junk, 1000: "again and again we go " * 20, 1001: "few words"}
    rows = quality.quality_rules(spark.createDataFrame([(i, t, "en") for i, t in texts.items()], "doc_id long, text string, lang string"),
                                 encoders.tokenizer_path("piece_bpe_32k.model")).collect()
    verdict = {r.doc_id: (r.base_failed, r.kept) for r in rows}
    assert verdict[1000] == verdict[1001] == (True, False)
    assert all(verdict[i] == (False, True) for i in range(90)) and all(verdict[i] == (False, False) for i in junk)
    assert quality.quality_rules(odd_docs, encoders.tokenizer_path("piece_bpe_32k.model")).count() == len(ODD) + 2
    assert quality.quality_rules(no_docs, encoders.tokenizer_path("piece_bpe_32k.model")).count() == 0


def encoded(seed, lines=25):
    """Made-up bytes as base64 lines."""
    return "\n".join(base64.b64encode(random.Random(seed * 1000 + i).randbytes(57)).decode() for i in range(lines))


def letters(seed, words=200):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randrange(3, 10))) for _ in range(words))


def kept(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return {r.doc_id: r.kept for r in quality.quality_rules(docs, encoders.tokenizer_path("piece_bpe_32k.model")).collect()}


def test_quality_rejects_encoded_data_and_random_letters(spark):
    rows = [(i, prose(i, 200), "en", f"s{i % 5}") for i in range(90)]
    got = kept(spark, [*rows, (900, encoded(1), "en", "s1"), (901, letters(1), "en", "s2")])
    assert not got[900] and not got[901] and all(got[i] for i in range(90))


def test_quality_judges_small_tables_and_rare_languages(spark):
    russian = "Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью."
    got = kept(spark, [(1, encoded(1), "en", "s"), (2, letters(2), "fi", "s"), (3, encoded(3, 2) + " a b c d e f g h i", "en", "s"),
                       (4, russian, "ru", "s"), (5, prose(5), "en", "s")])
    assert got == {1: False, 2: False, 3: False, 4: True, 5: True}


def test_one_source_of_junk_does_not_set_what_is_usual(spark):
    rows = [(i, prose(i, 200), "en", f"s{i % 5}") for i in range(80)]
    got = kept(spark, rows + [(900 + i, " ".join(w + "%%%$" for w in prose(900 + i, 110).split()), "en", "hot") for i in range(40)])
    assert all(got[i] for i in range(80)) and not any(got[900 + i] for i in range(40))


def test_quotes_link_replies(spark):
    rows = [("a", "l", 1, "user", "Where is the old map? I lost it."), ("b", "l", 2, "assistant", "Ana wrote:\n> Where is\n> the old map?\nIn the hall."),
            ("c", "l", 3, None, "> In the hall.\n>> Where is the old map?\nThanks!"), ("d", "l", 4, "user", ">> Where is the old map?\n> a lost message\nMe too"),
            ("e", "m", 5, "user", "> In the hall.\nother list"), ("f", None, None, None, None), ("a", "l", 1, "user", "Where is the old map? I lost it."),
            (None, "l", 6, "user", "> In the hall.")]
    messages = spark.createDataFrame(rows, "message_id string, list_id string, sent long, role string, text string")
    got = {r.message_id: (r.conversation, r.position, r.parent_id, r.text) for r in quoted_threads.link_quotations(messages).collect()}
    assert got == {"a": ("a", 0, None, "Where is the old map? I lost it."), "b": ("a", 1, "a", "In the hall."), "d": ("a", 2, "a", "Me too"),
                   "c": ("a", 3, "b", "Thanks!"), "e": ("e", 0, None, "other list"), "f": ("f", 0, None, "")}
    assert quoted_threads.link_quotations(messages.limit(0)).count() == 0


def test_leaks_equal_a_full_alignment():
    """Made-up texts and passages: all that a full table of edit distances finds is found, and nothing else."""
    def least_edits(passage, text):
        row = np.zeros(len(text) + 1, int)
        for i, c in enumerate(passage, 1):
            new = np.minimum(row[1:] + 1, row[:-1] + (np.frombuffer(text.encode("utf-32-le"), "<u4") != ord(c)))
            row = np.minimum.accumulate(np.concatenate(([i], new)) - np.arange(len(row))) + np.arange(len(row))
        return row.min()

    rng = random.Random(9)
    passages = [prose(i, 12).lower() for i in range(20)] + ["ab " * 30, "-" * 100, "x" * 40]
    index = decontaminate.Passages(list(enumerate(passages)))
    for i in range(150):
        passage, text = rng.choice(passages), prose(1000 + i, 30).lower()
        edited = list(passage)
        for _ in range(rng.randrange(len(passage) // 8)):
            edited[rng.randrange(len(edited))] = rng.choice(["", "q", "zz"])
        text = text[:90] + "".join(edited) + text[90:]
        want = {k for k, p in enumerate(passages) if least_edits(p, text) <= int(len(p) * decontaminate.EDITS)}
        assert {item for item, *_ in index.search(decontaminate.normalised(text))} == want


def test_repetitive_texts_take_little_memory():
    import tracemalloc

    index = decontaminate.Passages([(1, "-" * 100), (2, "= " * 60)])
    tracemalloc.start()
    assert {item for item, *_ in index.search(decontaminate.normalised("-" * 1_000_000))} == {1}
    assert tracemalloc.get_traced_memory()[1] < 400 << 20
    tracemalloc.stop()


def test_short_passages_are_found_as_they_stand():
    """The passages and texts are made up."""
    index = decontaminate.Passages([(1, "What is 2+2?"), (2, "Lima"), (3, "what IS 2+2?"), (4, "..."), (5, " "), (6, "")])
    found = {text: sorted(index.search(decontaminate.normalised(text))) for text in
             ["Q: what is 2+2?", "what is 2+20", "The limaçon", "In Lima...", "lima"]}
    assert found == {"Q: what is 2+2?": [(1, 3, 15, 0), (3, 3, 15, 0)], "what is 2+20": [], "The limaçon": [], "In Lima...": [(2, 3, 7, 0)],
                     "lima": [(2, 0, 4, 0)]}


def test_verdicts_hardly_depend_on_the_size_of_the_table(spark):
    """Made-up prose in a language of its own, and the same texts in tables of 40 and of 60."""
    texts = [(i, prose(i, 150), "xx", f"s{i % 3}") for i in range(60)]
    kept = []
    for count in (40, 60):
        docs = spark.createDataFrame(texts[:count], "doc_id long, text string, lang string, source string")
        verdicts = quality.quality_rules(docs, encoders.tokenizer_path("piece_bpe_32k.model")).where("doc_id < 40").collect()
        kept.append({r.doc_id: r.kept for r in verdicts})
    assert sum(kept[0][i] != kept[1][i] for i in range(40)) <= 1


def test_common_sentences_do_not_move_replies(spark):
    """Made-up messages: two conversations of one list in which the same polite sentence occurs."""
    rows = [("a", "l", 1, "user", "Can you bake bread? Yes, thank you."), ("b", "l", 2, "user", "Is the shop open today?"),
            ("c", "l", 3, "assistant", "On Monday, B wrote:\n> Is the shop open today?\nIt is open. Yes, thank you."),
            ("d", "l", 4, "user", "C wrote:\n> Yes, thank you.\nMy own three points are these:\n> It is open.\none, two, three"),
            ("e", "l", 5, "user", "> Can you bake bread? Yes, thank you.\nI can. Yes, thank you.")]
    messages = spark.createDataFrame(rows, "message_id string, list_id string, sent long, role string, text string")
    got = {r.message_id: (r.parent_id, r.text) for r in quoted_threads.link_quotations(messages).collect()}
    assert got["c"] == ("b", "It is open. Yes, thank you.") and got["e"][0] == "a"
    assert got["d"] == ("c", "My own three points are these:\none, two, three")


def test_quotes_equal_a_step_by_step_search(spark):
    """Made-up lists of messages that quote earlier ones, against a search message by message."""
    rng, rows, want, texts, authors = random.Random(12), [], {}, {}, collections.defaultdict(list)
    for i in range(300):
        own = [rng.choice(["yes thank you", "see below", f"sentence {i} {k}", f"point {rng.randrange(40)}"]) for k in range(rng.randrange(1, 4))]
        quoted = rng.choice(list(texts.values())) if texts and rng.random() < 0.7 else []
        credit = collections.Counter()
        for sentence in quoted:
            if authors[sentence]:
                credit[authors[sentence][-1]] += len(sentence) / len(authors[sentence])
        want[f"{i:03d}"] = f"{max(credit, key=lambda a: (round(credit[a], 9), a)):03d}" if credit else None
        for sentence in dict.fromkeys(own):
            authors[sentence].append(i)
        texts[i] = own
        rows.append((f"{i:03d}", "l", i, "user", "\n".join(f"> {s}." for s in quoted) + "\n" + " ".join(f"{s}." for s in own)))
    messages = spark.createDataFrame(rows, "message_id string, list_id string, sent long, role string, text string").repartition(5)
    assert {r.message_id: r.parent_id for r in quoted_threads.link_quotations(messages).collect()} == want


def test_budgets_equal_a_step_by_step_deal(spark):
    """Made-up trees of shares: rounds of dealing by weight until the budget is gone or nobody has room."""
    def room(node):
        return sum(room(n) for w, n in node.values() if w > 0) if isinstance(node, dict) else 2.0 * node

    def deal(node, budget, path, out):
        if not isinstance(node, dict):
            out[path] = budget
            return
        given = dict.fromkeys(node, 0.0)
        for _ in range(50):
            hungry = {k: w for k, (w, n) in node.items() if w > 0 and given[k] < room(n) - 1e-9}
            left = budget - sum(given.values())
            if not hungry or left < 1e-9:
                break
            for k, w in hungry.items():
                given[k] = min(room(node[k][1]), given[k] + left * w / sum(hungry.values()))
        for k, (_, below) in node.items():
            deal(below, given[k], (*path, k), out)

    rng = random.Random(6)
    for _ in range(6):
        weights = {level: {f"{level}{k}": rng.choice([0.0, 0.1, 0.3, 0.6]) for k in range(3)} for level in "ab"}
        weights["a"]["a0"] = 0.4
        tree = {a: (w, {b: (v, rng.choice([0, 50, 1000, 9000])) for b, v in weights["b"].items()}) for a, w in weights["a"].items()}
        leaves = spark.createDataFrame([(a, b, n) for a, (_, below) in tree.items() for b, (_, n) in below.items()], "a string, b string, tokens long")
        want = {}
        deal(tree, 3000.0, (), want)
        got = {(r.a, r.b): r.budget for r in mixing.leaf_budgets(leaves, ("a", "b"), weights, 3000.0, 2).collect()}
        assert got == pytest.approx(want, abs=1e-3)


def test_mix_meets_shares_and_passes_shortages_to_siblings(spark):
    rows = [(i, 10, "web", "en" if i % 2 else "de", "s") for i in range(400)] + [(1000 + i, 10, "books", "en", "s") for i in range(10)]
    docs = spark.createDataFrame([*rows, (None, None, None, None, None)], "doc_id long, tokens long, domain string, lang string, source string")
    mixed = mixing.mix_sources(docs, shares={"domain": {"web": 0.5, "books": 0.5}, "lang": {"en": 0.9, "de": 0.1}}, budget=2400.0, epochs=4)
    used = {(r.domain, r.lang): r.n for r in mixed.groupBy("domain", "lang").agg({"tokens": "sum"}).toDF("domain", "lang", "n").collect()}
    assert used["books", "en"] == 400  # four epochs of all it has; the rest goes to the web
    assert abs(used["web", "en"] - 1800) <= 10 and abs(used["web", "de"] - 200) <= 10
    everything = mixing.mix_sources(docs.where("doc_id is not null"), shares={"lang": {"en": 0.5, "de": 0.5}})
    assert everything.select("doc_id").distinct().count() == 410
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_pipeline_stages_take_odd_rows(spark, odd_docs, no_docs):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, odd_docs, root)
        assert kept.columns == odd_docs.columns and kept.distinct().count() <= len(ODD) + 1
        assert stage(spark, no_docs, root).count() == 0
    assert corpus_pipeline.run(spark, root).count() > 0
