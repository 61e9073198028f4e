"""Fill-in-the-middle training texts: a text is cut in three and its middle moves to the end.

Cuts are places between characters, texts are stored in bytes, and a character takes one to four of them. A learned
index finds the byte of a character: straight segments, each with a bounded error, predict it from the character's
number, and a stored correction of one byte makes the prediction exact.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 10
SPM_PERCENT = 20
SEED = 1

MAX_ERROR = 127  # a correction is a signed byte
SLICE_BYTES = 1 << 18


class CharacterIndex(NamedTuple):
    """Where each character of a UTF-8 text begins: one byte per character and a few numbers per segment."""

    first: np.ndarray  # number of each segment's first character
    start: np.ndarray  # byte where it begins
    slope: np.ndarray  # bytes per character along the segment
    corrections: np.ndarray
    n_bytes: int

    @property
    def n_characters(self) -> int:
        return len(self.corrections)

    def byte_of(self, characters: np.ndarray) -> np.ndarray:
        """The first byte of each character; that of the character after the last is the end of the text."""
        known = np.minimum(characters, self.n_characters - 1)
        segment = np.searchsorted(self.first, known, side="right") - 1
        guess = _along(self.start[segment], self.slope[segment], known - self.first[segment])
        return np.where(characters < self.n_characters, guess + self.corrections[known], self.n_bytes)


def _along(start: np.ndarray | int, slope: np.ndarray | float, steps: np.ndarray) -> np.ndarray:
    return start + np.floor(slope * steps).astype(np.int64)


def character_index(text: bytes) -> CharacterIndex:
    """Fits the index to the first bytes of all characters of a text that isn't empty.

    A segment runs from its first character to its last. Where it is off by more than MAX_ERROR bytes, it is
    halved. Long texts are fitted slice by slice, so that the index is most of the memory needed.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    segments, corrections, done = [], [], 0
    for at in range(0, len(data), SLICE_BYTES):
        begins = at + np.flatnonzero((data[at : at + SLICE_BYTES] & 0xC0) != 0x80)
        open_ranges = [(0, len(begins))] if len(begins) else []
        while open_ranges:
            a, b = open_ranges.pop()
            own = begins[a:b]
            slope = (own[-1] - own[0]) / max(1, b - a - 1)
            error = own - _along(own[0], slope, np.arange(b - a))
            if max(error.max(), -error.min()) > MAX_ERROR:
                half = (a + b) // 2
                open_ranges += [(half, b), (a, half)]
            else:
                segments.append((done + a, own[0], slope))
                corrections.append(error.astype(np.int8))
        done += len(begins)
    first, start, slope = zip(*segments)
    return CharacterIndex(np.array(first), np.array(start), np.array(slope), np.concatenate(corrections), len(data))


class Transformation(NamedTuple):
    """How texts are rearranged; its numbers decide by a hash of the seed and the id, the same in every run."""

    prefix: str = PREFIX
    suffix: str = SUFFIX
    middle: str = MIDDLE
    plain_percent: int = PLAIN_PERCENT
    spm_percent: int = SPM_PERCENT
    seed: int = SEED


def _rearranged(how: Transformation) -> Callable[[pa.Array, pa.Array], pa.Array]:
    marks = [mark.encode() for mark in (how.prefix, how.suffix, how.middle)]
    prefix, suffix, middle = marks

    def one(text: bytes | None, chance: list[int]) -> tuple:
        index = character_index(text) if text else None
        n = index.n_characters if index else 0
        if not text or any(mark in text for mark in marks) or chance[2] % 100 >= 100 - how.plain_percent:
            return text, n, "plain", None, None
        first, second = sorted((chance[0] % (n + 1), chance[1] % (n + 1)))
        a, b = index.byte_of(np.array([first, second]))
        if chance[3] % 100 < how.spm_percent:
            return b"".join((suffix, text[b:], prefix, text[:a], middle, text[a:b])), n, "spm", first, second - first
        return b"".join((prefix, text[:a], suffix, text[b:], middle, text[a:b])), n, "psm", first, second - first

    def run(texts: pa.Array, chances: pa.Array) -> pa.Array:
        rows = (one(text.as_buffer().to_pybytes() if text.is_valid else None, chance) for text, chance in zip(texts.cast(pa.large_binary()), chances.to_pylist()))
        out, n, form, prefix_chars, middle_chars = zip(*rows) if len(texts) else ((),) * 5
        columns = [pa.array(out, pa.binary()).cast(pa.string()), pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(prefix_chars, pa.int64()), pa.array(middle_chars, pa.int64())]
        return pa.StructArray.from_arrays(columns, ["text", "n", "form", "prefix_chars", "middle_chars"])

    return run


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", cut_col: str = "cut", how: Transformation = Transformation()) -> DataFrame:
    """`docs` with texts rearranged for fill-in-the-middle training, and a struct column `cut_col` that tells how.

    The first four groups of eight hexadecimal digits of the SHA-256 of `seed:id` are numbers h1 to h4. With n
    characters, the smaller of h1 % (n + 1) and h2 % (n + 1) ends the prefix and the larger one the middle.
    `plain_percent` of the texts stay plain (by h3). Of the others, `spm_percent` (by h4) become
    <S>suffix<P>prefix<M>middle and the rest <P>prefix<S>suffix<M>middle.

    `cut_col` holds n, form (plain, psm or spm), prefix_chars and middle_chars (null if plain).

    Defined cases: empty texts and those that hold one of the marks stay plain; a null text stays null, plain with
    n = 0; a null id counts as an empty one; rows with the same id get the same numbers. A column named `cut_col` is
    replaced; the others pass unchanged. Nothing is shuffled.
    """
    digest = F.sha2(F.concat(F.lit(f"{how.seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    chances = F.array(*(F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)))
    cut = F.arrow_udf(_rearranged(how), "text string, n long, form string, prefix_chars long, middle_chars long")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_col)).alias("rest"), cut(F.col(text_col), chances).alias("cut"))
    columns = [F.col("cut.text").alias(c) if c == text_col else F.col(f"rest.`{c}`") for c in docs.columns if c != cut_col]
    return rows.select(*columns, F.struct("cut.n", "cut.form", "cut.prefix_chars", "cut.middle_chars").alias(cut_col))


def restored(text: Column, form: Column, how: Transformation = Transformation()) -> Column:
    """The original text, from a rearranged one and its form."""
    # The pieces hold no mark, so each mark is found where it was put.
    pieces = lambda first, second, third: F.split(F.substr(text, F.lit(len(first) + 1)), f"\\Q{second}\\E|\\Q{third}\\E", 3)
    psm, spm = pieces(how.prefix, how.suffix, how.middle), pieces(how.suffix, how.prefix, how.middle)
    return F.when(form == "psm", F.concat(psm[0], psm[2], psm[1])).when(form == "spm", F.concat(spm[1], spm[2], spm[0])).otherwise(text)


def document_cuts(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: how it was cut, and the SHA-256 of the rearranged and of the restored text."""
    out = fill_in_middle(read_table(spark, tables, "documents").select("doc_id", "text"))
    digest = lambda text: F.sha2(F.coalesce(text, F.lit("")), 256)
    return out.select("doc_id", "cut.*", digest(F.col("text")).alias("output_sha256"), digest(restored(F.col("text"), F.col("cut.form"))).alias("restored_sha256"))
