"""Quality rules from how public tokenisers cope with a text.

Natural prose costs a tokeniser few tokens and uses many different ones. Markup, symbol noise,
shouting, encoding damage and endless repeats show up as few characters per token, as tokens
that cut through a character (the vocabulary spells it out byte by byte), or as a low entropy of the tokens. Each
language or script has its own band for these three figures, because vocabularies favour some.

A second vocabulary spells out in single bytes whatever symbols it lacks. The share of such pieces is
measured too, but no band uses it: it also lacks letters of clean texts in many languages.

Every distinct word of a task is tokenised once; the figures count each of its occurrences.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.texts import MEMORY, SPACES, WordHashes, as_bytes, in_parts, windows

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: A vocabulary with byte fallback.
PIECE_VOCABULARY = "piece_bpe_32k.model"
#: How the vocabulary's own tokeniser splits a text into pieces.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class Band:
    """What is accepted: characters per token, most tokens that cut through a character, least bits of entropy."""

    least_chars: float
    most_chars: float
    most_bytes: float
    least_entropy: float


#: Bands by language, then by script for texts of other languages or of none.
LANGUAGE_BANDS = {
    "en": Band(1.98, 8.0, 0.05, 5.3),
    "de": Band(2.10, 8.0, 0.05, 5.3),
    "fr": Band(1.80, 8.0, 0.05, 5.3),
    "es": Band(1.85, 8.0, 0.05, 5.3),
}
SCRIPT_BANDS = {
    "latin": Band(1.75, 8.0, 0.10, 5.3),
    "cyrillic": Band(1.2, 8.0, 0.20, 5.3),
    "han": Band(0.3, 4.0, 0.90, 5.3),
    "other": Band(0.2, 8.0, 1.0, 4.5),
}

#: The letters of each script.
SCRIPT_LETTERS = {
    "latin": r"[\p{L}&&\p{IsLatin}]",
    "cyrillic": r"[\p{L}&&\p{IsCyrillic}]",
    "han": r"[\p{L}&&[\p{IsHan}\p{IsHiragana}\p{IsKatakana}]]",
    "other": r"[\p{L}&&[^\p{IsLatin}\p{IsCyrillic}\p{IsHan}\p{IsHiragana}\p{IsKatakana}]]",
}

FIGURES = pa.struct(
    [(n, pa.int64()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens")]
    + [(n, pa.float64()) for n in ("chars_per_token", "byte_share", "token_entropy", "fallback_share")]
)
SPARK_FIGURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_tokens long, "
    "chars_per_token double, byte_share double, token_entropy double, fallback_share double"
)


def repeated_words(words: np.ndarray, size: int = 3) -> int:
    """Words that lie in a window of ``size`` words found twice or more."""
    found = windows(words, size)
    if len(found) < 2:
        return 0
    order = np.argsort(found)
    same = found[order[1:]] == found[order[:-1]]
    starts = np.zeros(len(words) + 1, np.int32)
    again = np.zeros(len(found), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    starts[: len(found)] += again
    starts[size : size + len(found)] -= again
    return int(np.count_nonzero(np.cumsum(starts[:-1])))


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def vocabulary_of(path: str):
    """A byte-level vocabulary read from a file of ranks, and for each token whether it cuts through a character."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    cut = np.zeros(max(ranks.values()) + 1, bool)
    for token, rank in ranks.items():
        cut[rank] = token != token.decode("utf-8", "ignore").encode()
    return tiktoken.Encoding("quality", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={}), cut


class WordTokens:
    """The tokens of each distinct word, kept one after another in one array, and its pieces by the vocabulary with byte fallback."""

    def __init__(self, path: str, pieces_path: str):
        import sentencepiece

        self.model, self.cut = vocabulary_of(path)
        self.piece_model = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        self.is_byte = np.array([self.piece_model.is_byte(i) for i in range(self.piece_model.vocab_size())])
        self.clear()

    def clear(self) -> None:
        self.index: dict[bytes, int] = {}
        self.ends = np.zeros(1, np.int64)
        self.pieces = np.zeros((0, 2), np.int32)  # how many, and how many of these are bytes
        self.tokens = np.zeros(0, np.uint16 if len(self.cut) <= 1 << 16 else np.int32)

    def of(self, texts: list[list[bytes]]) -> Iterator[tuple[np.ndarray, float]]:
        """The tokens of each text, every word taken with a space before it, and the share of its pieces that are bytes."""
        if len(self.index) > MEMORY:
            self.clear()
        new = list(set().union(*texts) - self.index.keys())
        if new:
            ids = [self.model.encode_ordinary(" " + w.decode()) for w in new]
            self.index.update(zip(new, range(len(self.index), len(self.index) + len(new)), strict=True))
            self.ends = np.r_[self.ends, self.ends[-1] + np.cumsum([len(x) for x in ids])]
            pieces = self.piece_model.encode([w.decode() for w in new], num_threads=1)
            self.pieces = np.r_[self.pieces, np.array([(len(x), np.count_nonzero(self.is_byte[x])) for x in pieces], np.int32)]
            self.tokens = np.r_[self.tokens, np.fromiter(chain.from_iterable(ids), self.tokens.dtype)]
        for words in texts:
            at = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
            sizes = self.ends[at + 1] - self.ends[at]
            ends = np.cumsum(sizes)
            pieces, spelt = self.pieces[at].sum(axis=0)
            yield self.tokens[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.ends[at] - ends + sizes, sizes)], float(spelt / max(pieces, 1))


def entropy(tokens: np.ndarray) -> float:
    """Bits per token of the text's own token frequencies."""
    if not len(tokens):
        return 0.0
    ordered = np.sort(tokens, kind="stable")
    edges = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1], True])
    share = np.diff(edges) / len(tokens)
    return float(-(share * np.log2(share)).sum())


def measure(vocabulary: str, pieces: str):
    """A function column that measures each text (see :data:`SPARK_FIGURES`) by a byte-level vocabulary and one with byte fallback."""

    def figures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes, tokeniser = WordHashes(), WordTokens(vocabulary, pieces)
        for batch in batches:
            rows = []
            parts = in_parts(as_bytes(batch))
            for text, (tokens, fallback) in ((t, k) for part in parts for t, k in zip(part, tokeniser.of([t.split() for t in part]), strict=True)):
                own, _ = hashes.of([text])
                dense = text.translate(None, SPACES.encode())
                chars = len(dense.decode("utf-8", "replace"))
                n = len(tokens)
                rows.append((
                    len(own), chars, len(text) - len(text.translate(None, SYMBOLS)), repeated_lines(text), repeated_words(own), n,
                    chars / n if n else 0.0, float(tokeniser.cut[tokens].mean()) if n else 0.0, entropy(tokens), fallback,
                ))
            columns = zip(*rows, strict=True) if rows else [[] for _ in FIGURES]
            yield pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, FIGURES, strict=True)], fields=list(FIGURES))

    # not deterministic to the optimiser, so that a filter on its result doesn't run it twice
    return F.arrow_udf(figures, SPARK_FIGURES).asNondeterministic()


def script_of(text: str | Column) -> Column:
    """The script that most letters of the text belong to; "other" if it has none."""
    counts = [F.struct(F.regexp_count(text, F.lit(letters)).alias("n"), F.lit(name).alias("script")) for name, letters in SCRIPT_LETTERS.items()]
    return F.greatest(*counts)["script"]


def within(band: Band, q: str) -> Column:
    """Whether the figures in struct column ``q`` lie inside ``band``. Short texts can't reach a high entropy."""
    reach = F.least(F.lit(band.least_entropy), 0.7 * F.log2(F.greatest(F.col(f"{q}.n_tokens"), F.lit(1))))
    return (
        F.col(f"{q}.chars_per_token").between(band.least_chars, band.most_chars)
        & (F.col(f"{q}.byte_share") <= band.most_bytes)
        & (F.col(f"{q}.token_entropy") >= reach)
    )


def in_band(q: str, text: str = "text", lang: str | None = "lang") -> Column:
    """Whether the figures in ``q`` lie inside the band of the text's language or else its script."""
    verdict = F.create_map(*chain.from_iterable((F.lit(name), within(band, q)) for name, band in SCRIPT_BANDS.items()))[script_of(text)]
    if lang is None:
        return verdict
    for name, band in LANGUAGE_BANDS.items():
        verdict = F.when(F.col(lang) == name, within(band, q)).otherwise(verdict)
    return verdict


def judge(docs: DataFrame, vocabulary: str, pieces: str | None = None) -> DataFrame:
    """``docs`` with a struct ``quality``: its figures, ``base_failed`` and ``kept``.

    base_failed: fewer than 50 words, or over half of them inside repeated 3-word windows. Null and
    empty texts have no words and so fail. ``kept`` also needs the band of the language or script.
    A column named ``quality`` is replaced; other columns stay as they are. ``pieces`` is the file of the
    vocabulary with byte fallback, by default that of TOKENIZER_DIR.
    """
    pieces = pieces or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_VOCABULARY)
    docs = docs.withColumn("quality", measure(vocabulary, pieces)("text"))
    words, repeats = F.col("quality.n_words"), F.col("quality.n_repeat_words")
    failed = (words < 50) | (100 * repeats > 50 * words)
    lang = "lang" if "lang" in docs.columns else None
    return docs.withColumn(
        "quality", F.col("quality").withField("base_failed", failed).withField("kept", ~failed & in_band("quality", lang=lang))
    )


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def run_judge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", "lang")
    return judge(docs, default_vocabulary()).select("doc_id", "quality.*")


def keep_good(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The documents that pass, with their own columns."""
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("own")
    lang = ["lang"] if "lang" in docs.columns else []
    return judge(docs.select(own, "text", *lang), vocabulary).where("quality.kept").select("own.*")
