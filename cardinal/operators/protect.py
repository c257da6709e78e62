"""Encrypted export: each task renders its rows as delimited text and pipes them through the
installed ``gpg`` (public key or passphrase); no cipher code of our own.

Rows go into ``gpg`` while its output goes into the file, so memory does not grow with a partition, and
plaintext never touches storage. Encrypted parts are written to a staging folder of the run and
moved into place only after every task succeeded; if any part fails, the job fails and the staging
folder is removed, so nothing is published.
"""

from __future__ import annotations

import contextlib
import itertools
import os
import secrets
import subprocess
import tempfile
import threading
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardinal.operators.export import BOM, csv_line
from cardinal.operators.files import create, locate
from cardinal.session import publish, remove_own_output

PIPE_BYTES = 1 << 20


class EncryptionError(RuntimeError):
    pass


@dataclass(frozen=True)
class Sealed:
    """An encrypted export: where it is, its rows, and the passphrase that opens it (none if a recipient's key does)."""

    path: str
    rows: int
    passphrase: str | None = field(repr=False)


@contextlib.contextmanager
def _home(public_key: str | None = None) -> Iterator[list[str]]:
    """Arguments for a key ring of its own, which knows ``public_key``."""
    with tempfile.TemporaryDirectory(prefix="gpg-") as home:
        os.chmod(home, 0o700)
        if public_key:
            subprocess.run(["gpg", "--homedir", home, "--batch", "--no-autostart", "--import"],
                           input=public_key.encode(), capture_output=True, check=True)
        yield ["--homedir", home]


def _pipe(args: Sequence[str], chunks: Iterable[bytes], passphrase: str | None, done: str) -> Iterator[bytes]:
    """What ``gpg`` makes of ``chunks``, as it comes; another thread feeds them in.

    gpg runs in batch mode without an agent, whose absence it reports as an error even if all went well, so
    success is read from its status lines: one of them must be ``done``.
    """
    status_r, status_w = os.pipe()
    fds, command = [status_w], ["gpg", "--batch", "--no-tty", "--no-autostart", "--yes", "--status-fd", str(status_w), *args]
    if passphrase is not None:
        secret_r, secret_w = os.pipe()
        os.write(secret_w, passphrase.encode())
        os.close(secret_w)
        fds.append(secret_r)
        command[1:1] = ["--pinentry-mode", "loopback", "--passphrase-fd", str(secret_r)]
    with tempfile.TemporaryFile() as messages:
        process = subprocess.Popen(command, stdin=subprocess.PIPE, stdout=subprocess.PIPE, stderr=messages, pass_fds=fds)
        for fd in fds:
            os.close(fd)
        failures: list[BaseException] = []

        def feed() -> None:
            try:
                with process.stdin as pipe:
                    for chunk in chunks:
                        pipe.write(chunk)
            except BrokenPipeError:
                pass  # gpg stopped early and says why
            except BaseException as error:
                failures.append(error)
                process.kill()

        feeder = threading.Thread(target=feed, daemon=True)
        feeder.start()
        with os.fdopen(status_r, errors="replace") as status:
            try:
                while chunk := process.stdout.read(PIPE_BYTES):
                    yield chunk
            finally:
                if process.poll() is None and process.stdout.read(1):
                    process.kill()  # the reader lost interest
                process.stdout.close()
                process.wait()
                feeder.join()
            lines = status.read()
        if failures:
            raise failures[0]
        if done not in lines:
            messages.seek(0)
            raise EncryptionError(f"gpg failed: {messages.read().decode(errors='replace')[-500:]}")


def encrypt(chunks: Iterable[bytes], out: BinaryIO, recipient: str | None = None, public_key: str | None = None,
            passphrase: str | None = None) -> None:
    """Write the encrypted form of ``chunks`` to ``out``."""
    if recipient:
        args, passphrase = ["--trust-model", "always", "--recipient", recipient, "--encrypt"], None
    elif passphrase:
        args = ["--symmetric", "--cipher-algo", "AES256"]
    else:
        raise EncryptionError("need a recipient key or a passphrase")
    with _home(public_key) as home:
        for chunk in _pipe([*home, *args], chunks, passphrase, done="END_ENCRYPTION"):
            out.write(chunk)


def decrypt(file: BinaryIO, passphrase: str | None = None) -> Iterator[bytes]:
    """The text of an encrypted file, piece by piece.

    Without a passphrase, the secret key must be in the key ring of the user that runs the task.
    """
    chunks = iter(lambda: file.read(PIPE_BYTES), b"")
    with _home() if passphrase is not None else contextlib.nullcontext([]) as home:
        yield from _pipe([*home, "--decrypt"], chunks, passphrase, done="DECRYPTION_OKAY")


def records(chunks: Iterable[bytes]) -> Iterator[str]:
    """The records of delimited text; a line break inside quotes does not end one."""
    rest, record = b"", b""
    for chunk in chunks:
        *lines, rest = (rest + chunk).split(b"\n")
        for line in lines:
            record += line
            if record.count(b'"') % 2:
                record += b"\n"
            else:
                yield record.decode("utf-8")
                record = b""
    if record or rest:
        yield (record + rest).decode("utf-8")


def export_encrypted(df: DataFrame, path: str, name: str, recipient: str | None = None,
                     public_key: str | None = None, passphrase: str | None = None, bom: bool = False) -> Sealed:
    """Encrypt the delimited-text export of ``df`` part by part into ``path/<name>-<part>.csv.gpg``.

    With a ``recipient``, only that key opens the files; otherwise ``passphrase`` does, or a fresh one if none is given.
    The caller must keep it: it is in the returned value and nowhere else. Nothing is published unless every part
    was encrypted.
    """
    spark: SparkSession = df.sparkSession
    if recipient:
        passphrase = None
    elif not passphrase:
        passphrase = secrets.token_urlsafe(24)
    root = path.rstrip("/")
    staging = f"{root}/_staging-{uuid.uuid4().hex}"
    header = ((BOM if bom else "") + ";".join(df.columns) + "\n").encode()

    def seal_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, rows = TaskContext.get().partitionId(), 0

        def text() -> Iterator[bytes]:
            nonlocal rows
            yield header
            for batch in itertools.chain([first], batches):
                rows += batch.num_rows
                yield "".join(f"{line}\n" for line in batch.column(0).to_pylist()).encode()

        first = next((batch for batch in batches if batch.num_rows), None)
        if first is not None:
            with create(f"{staging}/{name}-{part:05d}.csv.gpg") as out:
                encrypt(text(), out, recipient, public_key, passphrase)
        yield pa.RecordBatch.from_pydict({"rows": [rows]}, schema=pa.schema([("rows", pa.int64())]))

    try:
        counts = df.select(csv_line(df.schema)).mapInArrow(seal_partition, "rows long").agg(F.sum("rows").alias("n")).first()
    except Exception:
        remove_own_output(spark, staging)
        raise
    publish(spark, staging, root, prefix=f"{name}-")
    return Sealed(root, int(counts.n or 0), passphrase)


def read_encrypted_lines(spark: SparkSession, path: str, passphrase: str | None) -> DataFrame:
    """Decrypt every ``.gpg`` file under ``path`` (in the tasks) and return its records, header lines excluded.

    Fails if a file cannot be opened with the passphrase or, without one, with the secret keys at hand.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gpg").load(path).select("path")

    def decrypted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (name for batch in batches for name in batch.column("path").to_pylist()):
            fs, inner = locate(name)
            with fs.open_input_stream(inner, compression=None) as file:
                lines = records(decrypt(file, passphrase))
                next(lines, None)
                while part := list(itertools.islice(lines, 10_000)):
                    yield pa.RecordBatch.from_pydict({"line": part}, schema=pa.schema([("line", pa.string())]))

    return files.mapInArrow(decrypted, "line string")
