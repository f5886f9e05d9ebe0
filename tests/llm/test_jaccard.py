"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from placelight.llm import jaccard, queries, shingles
from placelight.llm.components import connected_components
from placelight.llm.jaccard import JaccardJoin
from placelight.operators.bounded import create_local_dataframe
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_words,
    split_on_whitespace,
    write_documents,
)
from tests.support import assert_same_rows


def shingle_set(text: str | None, width: int) -> frozenset:
    words = [word.encode().lower() for word in split_on_whitespace(text)]
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def find_similar_pairs(sets: dict, threshold: Fraction) -> dict[tuple[int, int], float]:
    pairs = {}
    for left, right in itertools.combinations(sorted(sets), 2):
        overlap = len(sets[left] & sets[right])
        union_size = len(sets[left]) + len(sets[right]) - overlap
        if overlap and overlap >= threshold * union_size:
            pairs[left, right] = overlap / union_size
    return pairs


def find_component_roots(nodes, edges) -> dict[int, int]:
    roots = {node: node for node in nodes}
    while any(roots[left] != roots[right] for left, right in edges):
        for left, right in edges:
            roots[left] = roots[right] = min(roots[left], roots[right])
    return roots


def generate_overlapping_texts(seed: int) -> list[str]:
    """Generate texts with varying degrees of overlap.

    Includes exact duplicates, near duplicates on both sides of any threshold, a chain of
    sliding windows, and texts that share a passage.
    """
    rng = random.Random(seed)
    passage = generate_words(1, 40)
    base = generate_words(2, 90)
    chain = generate_words(3, 200)
    texts = [base] * 20 + [chain[start : start + 70] for start in range(0, 120, 4)]
    for i in range(110):
        edited = list(base if i % 3 else rng.choice(texts))
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(edited))
            edited[pos : pos + 1] = generate_words(rng.randrange(6), rng.randint(0, 2))
        texts.append(edited)
    texts += [passage + generate_words(100 + i, rng.randint(0, 12)) for i in range(50)]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def test_shingle_hashing_preserves_set_overlaps():
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "A\tb  C",
        "a b c d",
        "b a c",
        "a b a b a b a b",
        "é",
        "É",
    ]
    hashed = [set(tokens) for tokens in shingles.shingle_sets(pa.array(texts), 4)]
    unhashed = [shingle_set(text, 4) for text in texts]
    overlaps = [[len(a & b) for a in sets for b in sets] for sets in (hashed, unhashed)]
    assert overlaps[0] == overlaps[1]


@pytest.mark.parametrize("threshold", ["3/10", "4/5", "17/20", "1"])
def test_similar_sets_share_a_signature_after_positional_filtering(threshold):
    threshold = Fraction(threshold)
    rng = np.random.default_rng(7)
    for _ in range(400):
        union_size = int(rng.choice([1, 2, 3, 5, 8, 13, 20, 40, 110]) + rng.integers(3))
        overlap = -(-union_size * threshold.numerator // threshold.denominator)
        tokens = np.sort(rng.integers(0, 2**63, union_size).astype(np.uint64))
        levels = rng.choice([8, 50, 60, 100], union_size, p=rng.dirichlet([0.3] * 4))
        # In half of the trials, put the differing tokens at the start of both prefixes.
        order = np.argsort(
            levels if rng.integers(2) else rng.random(union_size), kind="stable"
        )
        excluded_per_set = np.split(
            rng.permutation(order[: union_size - overlap]), [rng.integers(union_size)]
        )
        signature_sets = []
        for excluded in excluded_per_set:
            indices = np.delete(np.arange(union_size), excluded)
            signatures, n_missed = shingles.prefix_signatures(
                tokens[indices], levels[indices], threshold
            )
            signature_sets.append(set(signatures[len(indices) - n_missed >= overlap]))
        assert signature_sets[0] & signature_sets[1]


@pytest.mark.parametrize("level, n_single", [(0, 0), (8, 1501), (50, 0), (100, 0)])
def test_signature_count_is_bounded_when_combining_frequent_tokens(level, n_single):
    tokens = np.sort(
        np.random.default_rng(1).integers(0, 2**63, 10_000).astype(np.uint64)
    )
    signatures, _ = shingles.prefix_signatures(
        tokens, np.full(10_000, level), Fraction(17, 20)
    )
    assert len(set(signatures) & set(tokens.astype(np.int64))) == n_single
    assert 1500 * (level > 0) <= len(signatures) <= 15_000 * (level > 0)


def test_near_duplicate_groups_match_brute_force_on_edge_cases(spark, tmp_path):
    long_doc = generate_words(9, 40_000)
    texts = [
        *generate_overlapping_texts(1),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join(long_doc),
        " ".join(long_doc[3000:]),
    ]
    # Sharing 17 of 20 shingles meets the threshold exactly; sharing 16 does not.
    texts += [
        " ".join(generate_words(seed, n))
        for seed, n in [(20, 23), (20, 20), (21, 23), (21, 19)]
    ]
    rows = [*enumerate(texts, -5), (-5, texts[0])]
    sets = {doc_id: shingle_set(text, 4) for doc_id, text in rows}
    roots = find_component_roots(sets, find_similar_pairs(sets, Fraction(85, 100)))
    expected = [(doc_id, len(sets[doc_id]), roots[doc_id]) for doc_id, _ in rows]

    data_dir = write_documents(tmp_path, [*rows, (None, texts[0])])
    groups = queries.near_duplicate_groups(spark, data_dir)
    assert groups.columns == ["doc_id", "n_shingles", "component_id"]
    assert_same_rows(groups.collect(), [*expected, (None, len(sets[-5]), None)])


def test_skewed_group_split_across_blocks_keeps_all_pairs(spark):
    rows = list(enumerate(generate_overlapping_texts(2)))
    sets = {doc_id: shingle_set(text, 5) for doc_id, text in rows}
    canonical_ids = {tokens: doc_id for doc_id, tokens in reversed(sets.items())}
    pairs = find_similar_pairs(sets, Fraction(4, 5))
    roots = find_component_roots(sets, pairs)
    assert max(Counter(roots.values()).values()) > len(rows) / 4

    join = JaccardJoin(chunk_bytes=5000, block_shingles=700)
    documents = create_local_dataframe(spark, rows, DOCUMENT_SCHEMA)
    assert {row[0]: row[2] for row in join.components(documents).collect()} == roots
    result = join.join(documents)
    expected_links = [
        (*pair, similarity)
        for pair, similarity in pairs.items()
        if set(pair) <= set(canonical_ids.values())
    ]
    assert_same_rows(result.links.collect(), expected_links)
    assert_same_rows(
        result.members.collect(),
        [(k, len(s), canonical_ids[s]) for k, s in sets.items()],
    )


def test_large_near_duplicate_cluster_has_bounded_block_size_and_replication(
    spark, monkeypatch
):
    base, block_sizes = generate_words(1, 150), []
    near_duplicates = [
        [*base[: n % 150], f"edit{n}", *base[n % 150 + 1 :]] for n in range(2000)
    ]
    texts = near_duplicates + [generate_words(seed, 20) for seed in range(2, 4002)]
    original_verify = JaccardJoin._verify

    def verify_spy(join, assignments, *args, **kwargs):
        block_sizes.extend(
            row["count"] for row in assignments.groupBy("block").count().collect()
        )
        return original_verify(join, assignments, *args, **kwargs)

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    documents = create_local_dataframe(
        spark, list(enumerate(map(" ".join, texts))), DOCUMENT_SCHEMA
    )
    groups = sorted(JaccardJoin().components(documents).collect())
    assert [row.component_id for row in groups] == [0] * 2000 + list(range(2000, 6000))
    assert max(block_sizes) < 800
    assert sum(block_sizes) < 2100


def test_heavily_duplicated_rows_do_not_create_oversized_chunks(spark, monkeypatch):
    hot_text, null_id_text = (" ".join(generate_words(seed, 50)) for seed in (1, 2))
    rows = [(doc_id, " ".join(generate_words(doc_id, 20))) for doc_id in range(10, 200)]
    rows += [
        (3, f"{hot_text} more"),
        *[(7, hot_text), (None, null_id_text), (8, None)] * 3000,
    ]
    original_sign_chunk = jaccard._sign_chunk

    def sign_chunk_with_size_check(chunk, *args):
        assert chunk.num_rows < 200
        return original_sign_chunk(chunk, *args)

    monkeypatch.setattr(jaccard, "_sign_chunk", sign_chunk_with_size_check)
    groups = JaccardJoin(chunk_bytes=5000).components(
        create_local_dataframe(spark, rows, DOCUMENT_SCHEMA)
    )
    expected = {
        (7, 46, 3): 3000,
        (None, 46, None): 3000,
        (8, 0, 8): 3000,
        (3, 47, 3): 1,
    }
    expected |= {(doc_id, 16, doc_id): 1 for doc_id in range(10, 200)}
    assert Counter(map(tuple, groups.collect())) == expected


@pytest.mark.parametrize("corpus_bytes", [10**9, 10**12, 10**14])
def test_packed_row_count_and_chunk_size_are_bounded(corpus_bytes):
    join = JaccardJoin()
    n_chunks = join.n_chunks(corpus_bytes)
    assert n_chunks**2 <= corpus_bytes / 99
    assert corpus_bytes / n_chunks <= join.max_chunk_bytes


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(4).sample(range(40), 40)
    edges = [
        *itertools.pairwise(path),
        *((500, leaf) for leaf in range(100, 200)),
        (7, 7),
    ]
    roots = connected_components(
        create_local_dataframe(spark, edges, "left long, right long")
    )
    expected = {
        **dict.fromkeys(range(1, 40), 0),
        **dict.fromkeys([*range(101, 200), 500], 100),
    }
    assert_same_rows(roots.collect(), expected.items())
