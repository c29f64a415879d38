"""Test the source audit against a reference implementation and check transducer minimality."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfline.expected import load_expected_sql
from shelfline.llm.divergence import audit_sources
from shelfline.llm.queries import source_divergence
from shelfline.llm.term_vocabulary import build_vocabulary
from shelfline.llm.transducer import ABSENT, Transducer, build_transducer
from tests.expected import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

KEYS = st.sets(st.lists(st.sampled_from(b"\0ab\xff"), max_size=5).map(bytes))


def reference_audit(
    rows: list[tuple], min_documents: int, top_terms: int
) -> list[tuple]:
    term_freq = defaultdict(lambda: defaultdict(Counter))
    doc_freq = defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(
            rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
        term_freq[lang or ""][source or ""].update(terms)
        doc_freq[lang or ""].update(set(terms))

    def smoothed_distribution(counts: Counter, vocab: list[bytes]) -> dict:
        total = sum(counts[term] + 5 for term in vocab)
        return {term: 1 + 10**9 * (counts[term] + 5) // total for term in vocab}

    audit = []
    for lang, sources in term_freq.items():
        vocab = [
            term for term, count in doc_freq[lang].items() if count >= min_documents
        ]
        p = {
            source: smoothed_distribution(counts, vocab)
            for source, counts in sources.items()
        }
        q = smoothed_distribution(sum(sources.values(), Counter()), vocab)
        for source, probs in p.items():
            distances = {
                s.encode(): sum(abs(probs[t] - p[s][t]) for t in vocab)
                for s in p
                if s != source
            }
            terms = {
                t: probs[t] - q[t]
                for t in vocab
                if sources[source][t] and probs[t] > q[t]
            }
            for part, scores, limit in (
                ("pair", distances, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted(scores, key=lambda item: (-scores[item], item))[:limit]
                for rank, item in enumerate(ranked, 1):
                    audit.append(
                        (lang, source, part, item.decode(), scores[item], rank)
                    )
    return audit


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Synthetic documents, including tied terms that sort differently in UTF-8 and UTF-16."""
    rng = random.Random(2)
    langs = ["en", "e", "e\0n", "ÿ", None]
    sources = ["a", "a", "b", "B", "é", "", None]
    generated = [
        (
            n,
            generate_text(rng, "ka Lo É é 1 n", 30),
            rng.choice(langs),
            rng.choice(sources),
        )
        for n in range(150)
    ]
    edge_cases = [(None, text, "en", "odd") for text in EDGE_CASE_TEXTS] * 3
    tied = [(1, "😀 Ａ z y", "tie", "a")] * 3 + [(2, "w w w", "tie", s) for s in "bcd"]
    no_vocab_terms = [
        (3, None, "en", "silent"),
        (4, "once", "rare", "a"),
        (5, "", "rare", "b"),
    ]
    return [*generated, *edge_cases, *tied, *no_vocab_terms]


@settings(deadline=None)
@given(KEYS, KEYS)
def test_lookup_returns_ordinal_or_absent(keys, other_keys):
    sorted_keys = sorted(keys)
    lookup_keys = [*other_keys, *keys]
    transducer = Transducer.from_bytes(build_transducer(sorted_keys).to_bytes())
    expected = [
        sorted_keys.index(key) if key in keys else ABSENT for key in lookup_keys
    ]
    for repeats in (1, 20):
        actual = transducer.ordinals(pa.array(lookup_keys * repeats, pa.binary()))
        assert actual.tolist() == expected * repeats


@settings(deadline=None)
@given(KEYS)
def test_transducer_has_one_state_per_distinct_suffix_set(keys):
    prefixes = {b"", *(key[:length] for key in keys for length in range(len(key) + 1))}
    suffix_sets = {
        frozenset(k[len(p) :] for k in keys if k.startswith(p)) for p in prefixes
    }
    assert len(build_transducer(sorted(keys)).is_final) == len(suffix_sets)


def test_rejects_unsorted_keys():
    with pytest.raises(ValueError, match="rise strictly"):
        build_transducer([b"b", b"a"])


def test_vocabulary_ordinals_follow_sort_order_across_shards(spark, rows):
    vocabulary = build_vocabulary(documents(spark, rows), 3, shard_bytes=200)
    terms = vocabulary.terms.orderBy("ordinal").collect()
    keys = [row.lang.encode() + b"\xff" + row.term.encode() for row in terms]
    assert keys == sorted(keys) and [row.ordinal for row in terms] == list(
        range(len(terms))
    )
    assert vocabulary.shards.count() > 5


@pytest.mark.parametrize(
    "sizes",
    [
        {},
        {"tile": (2, 7), "shard_bytes": 200},
        {"shard_bytes": 200, "broadcast_bytes": 0},
    ],
    ids=["as it is", "in small tiles and shards", "without a broadcast"],
)
def test_audit_matches_reference_on_edge_case_rows(spark, rows, sizes):
    audit = audit_sources(
        with_conflicting_columns(documents(spark, rows)), 3, top_terms=4, **sizes
    )
    assert_same_rows(audit.collect(), reference_audit(rows, 3, top_terms=4))


def test_duplicated_text_without_spaces_is_a_single_term(spark):
    """The text consists of random ideographs; its near-duplicate differs only in the last one."""
    unspaced = "".join(
        map(chr, random.Random(3).choices(range(0x4E00, 0x9FFF), k=30_000))
    )
    rows = [(n, f"{unspaced} a", "zh", "mirror") for n in range(3)]
    rows += [
        (3, f"{unspaced[:-1]}é a a", "zh", "forum"),
        (4, unspaced[:-1], "zh", "forum"),
    ]
    audit = audit_sources(documents(spark, rows), 3).collect()
    assert_same_rows(audit, reference_audit(rows, 3, top_terms=50))
    assert [row.source for row in audit if row.item == unspaced] == ["mirror"]


def test_distances_are_zero_with_empty_vocabulary(spark):
    docs = documents(spark, [(1, "a b", "en", "x"), (2, None, "en", None)])
    expected = [("en", "x", "pair", "", 0, 1), ("en", "", "pair", "x", 0, 1)]
    assert_same_rows(audit_sources(docs).collect(), expected)
    assert audit_sources(documents(spark, [])).isEmpty()


def test_query_matches_expected_sql(spark, sample_dir):
    audit = source_divergence(spark, sample_dir).toArrow()
    assert_matches_sql(audit, load_expected_sql("source_divergence"), sample_dir)
