"""Token counts per field or section, computed by tokenizing each document once.

Tokens can span section boundaries, so encoding sections separately would not match what a model
sees. Instead, the whole document is encoded, token character spans are interval-joined to section
spans, and a rule allocates tokens that overlap multiple sections. The join is a task-local binary
search, so tokens are never exploded into rows and no shuffle is needed.
"""

import base64
import os
import re
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelight.llm.batches import split_batches
from placelight.llm.words import sanitize_utf8, text_or_empty

CROSSING_RULES = ("majority", "first", "last", "proportional")
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Byte-level BPE pre-tokenization pattern. The group lets one automaton match its alternatives.
_SPLIT_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
# The pattern backtracks on whitespace, and the regex engine fails on a million-character run.
_MAX_BLANK_RUN = 500_000
_SECTIONS_TYPE = "array<struct<name: string, start: long, length: long>>"
_COUNTS_SCHEMA = (
    "section long, name string, start long, end long, "
    "n_tokens double, n_crossing long, doc_tokens long"
)

Spans = tuple[np.ndarray, np.ndarray]
Encoder = Callable[[str], Spans]


def attribute_tokens(
    documents: DataFrame,
    text: Column,
    sections: Column,
    *,
    rule: str = "majority",
    vocabulary: str | None = None,
    key: str = "doc_id",
) -> DataFrame:
    """Return one row per section of each document, with ``n_tokens`` summing to ``doc_tokens``.

    The other columns are the key, the zero-based ``section`` index, ``name``, ``start``, ``end``
    and ``n_crossing``, the number of tokens only partly inside the section. Tokens outside all
    sections are counted in a row with section -1 and a null name; documents without sections
    always get this row. Null text is treated as empty and has 0 tokens. Special tokens are encoded
    as ordinary text. Duplicate rows are preserved.

    Args:
        sections: Structs of ``name``, ``start`` and ``length`` in code points, in text order. A
            null start defaults to the end of the previous section, and a null length to 0.
            Sections are clipped to the text, and overlaps are assigned to the earlier section.
        rule: How to allocate a token that overlaps multiple sections: to the ``first``, to the
            ``last``, to the one with the ``majority`` of its characters (ties go to the first), or
            ``proportional`` to the overlap. ``n_tokens`` is a double only for ``proportional``.
        vocabulary: Driver-local path to a byte-level BPE ``.tiktoken`` rank file or a ``.json``
            tokenizer. Defaults to `DEFAULT_VOCABULARY` in the ``TOKENIZER_DIR`` directory.
            With a rank file, whitespace runs are encoded in chunks of 500,000 characters.
    """
    if rule not in CROSSING_RULES:
        raise ValueError(f"The rule must be one of {', '.join(CROSSING_RULES)}")
    vocab_path = Path(
        vocabulary or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_VOCABULARY
    )
    load_encoder = _json_encoder if vocab_path.suffix == ".json" else _rank_file_encoder
    definition = documents.sparkSession.sparkContext.broadcast(vocab_path.read_bytes())

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in split_batches(batches):
            encode = encode or load_encoder(definition.value)
            yield _count_batch(batch, encode, rule)

    input_df = documents.select(
        F.col(key).alias("key"),
        sanitize_utf8(text_or_empty(text)).alias("text"),
        F.coalesce(sections.cast(_SECTIONS_TYPE), F.array()).alias("sections"),
    )
    counts = input_df.mapInArrow(
        count_tokens, f"key {input_df.dtypes[0][1]}, {_COUNTS_SCHEMA}"
    )
    n_tokens = F.col("n_tokens").cast("double" if rule == "proportional" else "long")
    return counts.withColumn("n_tokens", n_tokens).withColumnRenamed("key", key)


def paragraph_sections(text: Column) -> Column:
    """Build one section per line, newline included: ``lead`` for the first, then ``body``."""
    return F.transform(
        F.split(text_or_empty(text), "\n"),
        lambda line, i: _section(
            F.when(i == 0, "lead").otherwise("body"), F.length(line) + 1
        ),
    )


def concat_fields_with_sections(
    fields: Sequence[str], separator: str = "\n"
) -> tuple[Column, Column]:
    """Return the concatenated text and one section per field, including its trailing separator."""
    parts = {field: text_or_empty(field) for field in fields}
    sections = (
        _section(F.lit(name), F.length(parts[name]) + len(separator)) for name in parts
    )
    return F.concat_ws(separator, *parts.values()), F.array(*sections)


def allocate_tokens(
    tokens: Spans, sections: Spans, rule: str
) -> tuple[np.ndarray, ...]:
    """Interval-join tokens to ordered, disjoint sections.

    Returns per-section token counts, per-section counts of boundary-crossing tokens, and a mask
    of the tokens that overlap no section.
    """
    starts, ends = tokens
    nonempty = np.flatnonzero(sections[1] > sections[0])
    lows = sections[0][nonempty]
    highs = sections[1][nonempty]
    first_section = np.searchsorted(highs, starts, side="right")
    n_matches = np.maximum(np.searchsorted(lows, ends, side="left") - first_section, 0)
    token = np.repeat(np.arange(len(starts)), n_matches)
    rank = np.arange(len(token)) - (np.cumsum(n_matches) - n_matches)[token]
    section = first_section[token] + rank
    overlap = np.minimum(ends[token], highs[section]) - np.maximum(
        starts[token], lows[section]
    )
    if rule == "proportional":
        weights = overlap / np.bincount(token, overlap)[token]
    else:
        priority = {
            "first": -rank,
            "last": rank,
            "majority": overlap * len(nonempty) - rank,
        }[rule]
        max_priority = np.zeros(len(starts), dtype=np.int64)
        np.maximum.at(max_priority, token, priority)
        weights = priority == max_priority[token]
    crossing = section[overlap < (ends - starts)[token]]
    return (
        np.bincount(nonempty[section], weights, len(sections[0])),
        np.bincount(nonempty[crossing], minlength=len(sections[0])),
        n_matches == 0,
    )


def _section(name: Column, length: Column) -> Column:
    return F.struct(
        name.alias("name"), F.lit(None).alias("start"), length.alias("length")
    )


def _count_batch(batch: pa.RecordBatch, encode: Encoder, rule: str) -> pa.RecordBatch:
    """Count tokens per section, using batch-wide offsets so one interval join covers all texts."""
    texts = batch["text"].to_pylist()
    sections = batch["sections"].flatten()
    n_sections = batch["sections"].value_lengths().to_numpy()
    rows = np.arange(len(texts))
    lengths = np.array([len(text) for text in texts])
    offsets = np.cumsum(lengths + 1) - lengths - 1
    encodings = [encode(text) for text in texts]
    doc_tokens = np.array([len(starts) for starts, _ in encodings])
    token_rows = np.repeat(rows, doc_tokens)
    section_rows = np.repeat(rows, n_sections)
    token_spans = tuple(
        np.concatenate(bounds) + offsets[token_rows] for bounds in zip(*encodings)
    )
    positions = (
        np.arange(len(section_rows))
        - (np.cumsum(n_sections) - n_sections)[section_rows]
    )
    starts, ends = _section_bounds(sections, positions, lengths[section_rows])
    section_spans = (starts + offsets[section_rows], ends + offsets[section_rows])
    counts, n_crossing, is_unmatched = allocate_tokens(token_spans, section_spans, rule)

    n_unmatched = np.bincount(token_rows[is_unmatched], minlength=len(texts))
    fallback_rows = np.flatnonzero((n_unmatched > 0) | (n_sections == 0))
    section_rows = np.concatenate([section_rows, fallback_rows])
    names = sections.field("name")
    return pa.record_batch(
        {
            "key": batch["key"].take(section_rows),
            "section": np.concatenate([positions, np.full_like(fallback_rows, -1)]),
            "name": pa.concat_arrays([names, pa.nulls(len(fallback_rows), names.type)]),
            "start": np.concatenate([starts, np.zeros_like(fallback_rows)]),
            "end": np.concatenate([ends, lengths[fallback_rows]]),
            "n_tokens": np.concatenate([counts, n_unmatched[fallback_rows]]).astype(
                float
            ),
            "n_crossing": np.concatenate([n_crossing, np.zeros_like(fallback_rows)]),
            "doc_tokens": doc_tokens[section_rows],
        }
    )


def _section_bounds(
    sections: pa.StructArray, positions: np.ndarray, limits: np.ndarray
) -> Spans:
    _, starts, lengths = sections.flatten()
    bounds, end = [], 0
    specs = zip(
        positions, starts.to_pylist(), lengths.to_pylist(), limits.tolist(), strict=True
    )
    for position, start, length, limit in specs:
        prev_end = end if position else 0
        start = prev_end if start is None else start
        clipped_start = min(max(start, prev_end), limit)
        end = min(max(start + (length or 0), clipped_start), limit)
        bounds.append((clipped_start, end))
    return tuple(np.array(bounds, dtype=np.int64).reshape(-1, 2).T)


def _rank_file_encoder(definition: bytes) -> Encoder:
    """Build a tiktoken encoder. Each span covers every character the token's bytes overlap."""
    lines = map(bytes.split, definition.strip().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "ranks", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    token_bytes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
    token_bytes[list(ranks.values())] = [len(token) for token in ranks]

    def encode(text: str) -> Spans:
        blank_runs = re.finditer(r"\s{64,}", text) if len(text) > _MAX_BLANK_RUN else ()
        splits = [
            pos for run in blank_runs for pos in range(*run.span(), _MAX_BLANK_RUN)[1:]
        ]
        chunks = (text[start:end] for start, end in pairwise([0, *splits, len(text)]))
        ids = [
            encoding.encode_to_numpy(chunk, disallowed_special=()) for chunk in chunks
        ]
        sizes = token_bytes[np.concatenate(ids)]
        ends = np.cumsum(sizes)
        if text.isascii():
            return ends - sizes, ends
        cumulative_chars = np.cumsum(
            np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
        )
        return cumulative_chars[ends - sizes] - 1, cumulative_chars[ends - 1]

    return encode


def _json_encoder(definition: bytes) -> Encoder:
    """Build an encoder from tokenizer JSON. Zero-width tokens map to the preceding character."""
    tokenizer = tokenizers.Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.post_processor = tokenizers.processors.Sequence([])
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> Spans:
        offsets = tokenizer.encode(text, add_special_tokens=False).offsets
        starts, ends = np.array(offsets, dtype=np.int64).reshape(-1, 2).T
        ends = np.maximum(ends, 1)
        return np.minimum(starts, ends - 1), ends

    return encode
