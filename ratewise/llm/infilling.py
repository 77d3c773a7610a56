"""Fill-in-the-middle documents, assembled by a secondary sort.

A document is cut into units (a word with the blanks before it, or blanks at the end), and two drawn
cuts divide them into prefix, middle and suffix. Some documents stay plain, the others are written as
prefix, suffix, middle (psm) or suffix, prefix, middle (spm), each part behind its marker. The draws
come from a hash of a seed and the key alone, so a document always gets the same form.

No task puts a changed text together. The cutting task emits pieces of a thousand units, keyed by
row and place in the output. Spark partitions the pieces by row and sorts them within the partitions, and
the next function streams them in output order. ``fold_outputs`` adds them to a running digest; to
check that nothing was lost, it reads the markers, gives each piece its place in the restored text
and has the same partitions sorted once more. ``output_texts`` collects the texts themselves.

Defined results: a null text is empty; an empty text, and one that holds a marker, stays plain; a
null key draws like the word "null". Repeated rows give repeated results, and an empty table an
empty one. A plain text is digested where it lies and sends no pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
ORDER = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
RESTORED = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}  # the parts' places in the document
#: Units of a piece, and the bytes after which it ends in any case.
CHUNK_UNITS, CHUNK_BYTES = 1024, 1 << 14
BLANK = np.zeros(256, dtype=bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True

NOTE = [("key", pa.string()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output_sha256", pa.string())]
NOTE_SQL = "key string, n bigint, form string, prefix_chars bigint, middle_chars bigint, output_sha256 string"
#: A row with a note describes its document and stands before the document's pieces.
PIECE = pa.schema([("row", pa.int64()), ("part", pa.int32()), ("at", pa.int64()), ("piece", pa.binary()), ("note", pa.struct(NOTE))])
PIECE_SQL = f"row bigint, part int, at bigint, piece binary, note struct<{NOTE_SQL.replace(' ', ': ').replace(',: ', ', ')}>"


@dataclass(frozen=True)
class Forms:
    """Shares, in per cent, of the documents that are changed and of the changed ones written as spm."""

    changed: int = 50
    spm: int = 80
    seed: int = 42


def unit_ends(text: bytes) -> np.ndarray:
    """Where each unit of a text ends, in bytes."""
    blank = BLANK[np.frombuffer(text, np.uint8)]
    ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    return np.append(ends, len(text)) if text else ends


def count_chars(text: bytes) -> int:
    return int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))


def cut_document(key: str | None, text: bytes, forms: Forms, send_plain: bool) -> tuple[dict, list[tuple[int, int, bytes]]]:
    """A document's note, and its pieces: part of the output, place in it, bytes.

    A plain text is digested at once and has no pieces, unless ``send_plain`` asks for them.
    """
    draw = sha256(f"{forms.seed}:{'null' if key is None else key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(draw[i:i + 8], 16) for i in range(0, 32, 8))
    stops = np.concatenate([[0], unit_ends(text)])
    n, pieces = len(stops) - 1, []

    def send(part: int, low: int, high: int) -> None:
        for i in range(low, high, CHUNK_UNITS):
            begin, end = int(stops[i]), int(stops[min(i + CHUNK_UNITS, high)])
            pieces.extend((part, at, text[at:min(at + CHUNK_BYTES, end)]) for at in range(begin, end, CHUNK_BYTES))

    note = {"key": key, "n": n, "form": "plain", "prefix_chars": None, "middle_chars": None, "output_sha256": None}
    if not text or any(m in text for m in RESTORED) or h3 % 100 >= forms.changed:
        if send_plain:
            send(0, 0, n)
        return {**note, "output_sha256": sha256(text).hexdigest()}, pieces
    first, last = sorted((h1 % (n + 1), h2 % (n + 1)))
    form = "spm" if h4 % 100 < forms.spm else "psm"
    spans = {PREFIX: (0, first), MIDDLE: (first, last), SUFFIX: (last, n)}
    for part, marker in enumerate(ORDER[form]):
        pieces.append((part, -1, marker))
        send(part, *spans[marker])
    a, b = int(stops[first]), int(stops[last])
    return {**note, "form": form, "prefix_chars": count_chars(text[:a]), "middle_chars": count_chars(text[a:b])}, pieces


class _Rows:
    """Rows of pieces, given out as batches of bounded size."""

    def __init__(self):
        self.rows, self.size = [], 0

    def add(self, row: int, part: int, at: int, piece: bytes | None, note: dict | None) -> None:
        self.rows.append((row, part, at, piece, note))
        self.size += 100 + len(piece or b"")

    def batches(self, least: int = 1 << 23) -> Iterator[pa.RecordBatch]:
        if self.rows and self.size >= least:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*self.rows), PIECE)], schema=PIECE)
            self.rows, self.size = [], 0


def output_pieces(docs: DataFrame, key: str, text: str, forms: Forms = Forms(), send_plain: bool = False) -> DataFrame:
    """The pieces of every document, partitioned by row and sorted by place in the output."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = _Rows()
        for batch in batches:
            for row, key, body in zip(*batch.columns):
                note, pieces = cut_document(key.as_py(), (body.as_py() or "").encode(), forms, send_plain)
                out.add(row.as_py(), -1, 0, None, note)
                for part, at, piece in pieces:
                    out.add(row.as_py(), part, at, piece, None)
                yield from out.batches()
        yield from out.batches(0)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).cast("string"), F.col(text))
    return rows.mapInArrow(cut, PIECE_SQL).repartition("row").sortWithinPartitions("row", "part", "at")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def output_texts(docs: DataFrame, key: str, text: str, forms: Forms = Forms()) -> DataFrame:
    """One row per document: key (as text), form and output, the text to train on."""
    pieces = output_pieces(docs, key, text, forms, send_plain=True)
    joined = F.expr("cast(listagg(piece) within group (order by part, at) as string)")
    return pieces.groupBy("row").agg(F.first("note", ignorenulls=True).alias("note"), F.coalesce(joined, F.lit("")).alias("output")).select("note.key", "note.form", "output")


def fold_outputs(pieces: DataFrame) -> DataFrame:
    """One row per document: key (as text), n, form, prefix_chars, middle_chars, output_sha256 and restored_sha256."""

    def digest_output(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, row, note, total, part, place = _Rows(), None, None, sha256(), 0, 0

        def finish() -> None:
            if note is not None:
                out.add(row, -1, 0, None, {**note, "output_sha256": note["output_sha256"] or total.hexdigest()})

        for at_row, _, _, piece, fresh in _read(batches):
            if fresh is not None:
                finish()
                row, note, total = at_row, fresh, sha256()
                continue
            total.update(piece)
            if piece in RESTORED:  # a text that is cut holds no marker of its own
                part = RESTORED[piece]
            else:
                place += 1
                out.add(row, part, place, piece, None)
            yield from out.batches()
        finish()
        yield from out.batches(0)

    def digest_restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, note, total = [], None, sha256()

        def finish() -> None:
            if note is not None:
                found.append({**note, "restored_sha256": note["output_sha256"] if note["form"] == "plain" else total.hexdigest()})

        for _, _, _, piece, fresh in _read(batches):
            if fresh is not None:
                finish()
                note, total = fresh, sha256()
            else:
                total.update(piece)
            if len(found) >= 10_000:
                yield pa.RecordBatch.from_pylist(found, result)
                found = []
        finish()
        yield pa.RecordBatch.from_pylist(found, result)

    result = pa.schema([*NOTE, ("restored_sha256", pa.string())])
    restored = pieces.mapInArrow(digest_output, PIECE_SQL).sortWithinPartitions("row", "part", "at")
    return restored.mapInArrow(digest_restored, f"{NOTE_SQL}, restored_sha256 string")
