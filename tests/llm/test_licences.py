"""Licence notices against a plain search. All texts here are made up for the tests."""

import random
import re

from cardinal.llm import licences

PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
SCHEMA = "doc_id long, text string"


def searched(text):
    """Word count, phrase places and labels, found by trying every place."""
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    found = [(i, label) for label, phrase in PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    places = [i for i, _ in found]
    return (len(words), len(found), min(places, default=None), max(places, default=None),
            ",".join(sorted({label for _, label in found})))


def test_phrases_equal_a_plain_search(spark):
    rng = random.Random(11)
    parts = ["under", "the", "MIT", "license", "License,", "Apache", "version", "2", "cc-by", "by", "CC", "nc", "é", "under the mit",
             "cc by nc", "apache license version 2", "under the MIT license", "\n", "--"]
    texts = [" ".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(600)] + [None, "", "mit " * 50_000 + "license"]
    got = licences.licence_scan(spark.createDataFrame(list(enumerate(texts)), SCHEMA).repartition(4)).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in got} == {i: searched(t) for i, t in enumerate(texts)}
    assert all(0 <= r.score <= 1 for r in got)


def test_whole_notices_are_named_and_their_words_alone_are_not(spark):
    lines = licences.NOTICES.read_text(encoding="utf-8").splitlines()
    notices = [line.split(": ", 1) for line in lines]
    texts = ["Read this first. " + re.sub(r"[\[\]]", "", notice) + " Thank you." for _, notice in notices]
    mixed = [" ".join(random.Random(5).sample(t.split(), len(t.split()))) for t in texts[13:]]
    docs = spark.createDataFrame(list(enumerate(texts + mixed)), SCHEMA)
    got = {r.doc_id: r for r in licences.licence_scan(docs).collect()}
    for i, (label, _) in enumerate(notices):
        assert label in got[i].labels.split(",") and got[i].score == 1.0
    assert all(got[len(texts) + i].labels == "" for i in range(len(mixed)))


def test_common_words_are_not_looked_up(spark):
    """Words that most documents have are in the index only where a key phrase has no rarer one."""
    words = spark.createDataFrame(licences.notice_words(),
                                  "word string, notice int, label string, place int, phrase array<string>")
    common = {"the", "of", "and", "to", "this", "in", "or", "software", "license"}
    uses = spark.createDataFrame([(r[0], 900 if r[0] in common else 3) for r in {r[0]: r for r in licences.notice_words()}.values()],
                                 "word string, count long")
    index = licences.rare_word_index(words, uses, 1000).collect()
    long = {r[1] for r in licences.notice_words() if r[3] > 20}
    assert not {r.word for r in index if r.notice in long} & common
    assert {r.notice for r in index if r.anchor} == {r[1] for r in licences.notice_words()}
    assert max(sum(r.notice == n for r in index) for n in long) <= licences.RAREST + 1
