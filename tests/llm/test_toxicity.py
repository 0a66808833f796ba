"""Test fuzzy matching against edit distance and toxicity on held-out data. Insults are synthetic."""

from __future__ import annotations

import zlib
from random import Random
from string import ascii_lowercase

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendmill.llm import queries
from spendmill.llm.fuzzy_trie import NO_TERM, FuzzyTrie
from spendmill.llm.lexicon import Lexicon, Term
from spendmill.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.compare import rows_of
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    documents,
    make_df,
    generate_text,
    sample_dir,
    read_sample_rows,
    with_extra_columns,
)

INSULTS = ["numbskull", "dolt", "crétin"]
MODEL = ToxicityModel(
    Lexicon((Term("numbskull", edits=2), Term("dolt", edits=1)), {"bolt"})
)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(prev[j] + (left_char != right_char), prev[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=6), st.integers(0, 2), max_size=8
    ),
    st.lists(st.text("abé😀z", min_size=1, max_size=8), min_size=1, max_size=30),
)
def test_fuzzy_trie_finds_nearest_term_within_max_edit_distance(terms, words):
    ends = np.cumsum([len(word) for word in words])
    code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.int32)
    matches = FuzzyTrie(list(terms.items())).match(
        code_points, np.append(0, ends[:-1]), ends
    )
    for word, match in zip(words, matches.tolist()):
        candidates = [
            (edit_distance(word, term), n, terms[term]) for n, term in enumerate(terms)
        ]
        within_limit = [
            [edits, n] for edits, n, max_edits in candidates if edits <= max_edits
        ]
        assert match == min(within_limit, default=[NO_TERM, NO_TERM])


def test_flags_misspelled_insults_but_not_quotations(spark):
    cases = {
        "You NUMBSKULL!": 1,
        "what a numskul that is": 1,
        "you d*lt": 1,
        "tighten the bolt, you": 0,
        "anecdolts of numbers": 0,
        'The sign read "you numbskull" in red.': 0,
        "They called me a dolt at school.": 0,
        "> you dolt\nPlease be polite.": 0,
        '"Hello" you dolt "bye"': 1,
    }
    scored = score_toxicity(documents(spark, cases), MODEL)
    assert dict(rows_of(scored, "text", "predicted")) == cases


def test_scores_edge_case_rows_and_preserves_input_columns(spark):
    long_text = generate_text(0, 400_000) + " you dolt"
    rows = [(None, None), (1, ""), (2, long_text), (3, "dolt"), (3, "dolt")]
    input_df = with_extra_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows), "score", "found", "abuse"
    )
    scored = score_toxicity(input_df, MODEL)
    actual = rows_of(scored, "doc_id", "predicted", "found", "score")
    assert [row[:3] for row in actual] == [
        (n, int(bool(text)), "mine") for n, text in rows
    ]
    assert 0 < actual[0][3] == actual[1][3] < 0.5
    non_toxic = drop_toxic(input_df, MODEL)
    assert non_toxic.columns == input_df.columns
    assert rows_of(non_toxic, "doc_id", "score") == [(None, "mine"), (1, "mine")]


def test_model_without_labels_uses_only_seed_terms_and_handles_empty_input(spark):
    empty_df = documents(spark, [])
    model = fit_toxicity(
        empty_df, make_df(spark, LABELS_SCHEMA, [(None, 1, 1), (7, 1, None)]), ["Dolt"]
    )
    assert score_toxicity(empty_df, model).isEmpty()
    scored = score_toxicity(documents(spark, ["you dolt", "you numbskull"]), model)
    assert rows_of(scored, "doc_id", "predicted") == [(0, 1), (1, 0)]


def test_learned_lexicon_excludes_harmless_near_matches_and_near_duplicate_boilerplate(
    spark,
):
    def make_text(seed: int) -> str:
        extra_words = Random(seed).sample(INSULTS, 2) if seed % 5 == 0 else ["bolt"]
        return " ".join([generate_text(seed), *extra_words])

    boilerplate = " ".join(f"bystander{n}" for n in range(30))
    texts = [make_text(n) for n in range(300)] + [
        f"{boilerplate} dolt crétin {n}" for n in range(40)
    ]
    labels = make_df(
        spark, LABELS_SCHEMA, [(n, 1, int(n % 5 == 0 or n >= 300)) for n in range(340)]
    )
    model = fit_toxicity(documents(spark, texts), labels, max_examples=250)
    assert {term.word for term in model.lexicon.terms} == set(INSULTS)
    held_out = [
        make_text(1000),
        make_text(1001),
        f"{generate_text(1)} numbskul cretin",
        "bolt " * 9,
    ]
    scored = score_toxicity(documents(spark, held_out), model)
    assert rows_of(scored, "doc_id", "predicted") == [(0, 1), (1, 0), (2, 1), (3, 0)]


def test_fuzzy_matches_are_downweighted_for_term_with_many_harmless_neighbours(spark):
    # The misspellings are synthetic test data.
    suffixes = (
        ["dolt"] * 40
        + ["dope"] * 6
        + ["bolt", "colt", "jolt", "volt", "doll"]
        + [""] * 450
    )
    texts = [f"{generate_text(n)} {suffix}" for n, suffix in enumerate(suffixes)]
    labels = make_df(
        spark, LABELS_SCHEMA, [(n, 1, int(n < 46)) for n in range(len(texts))]
    )
    model = fit_toxicity(documents(spark, texts), labels)
    scored = score_toxicity(documents(spark, ["d*lt", "bolt", "dolt", "dole"]), model)
    masked, harmless, exact, ambiguous = scored.orderBy("doc_id").collect()
    assert [(hit.term, hit.edits) for hit in masked.hits] == [("dolt", 1)]
    assert 0 < masked.hits[0].abuse < 0.2
    assert not harmless.hits and harmless.score < masked.score < exact.score
    assert [hit.term for hit in ambiguous.hits] == ["dope"]


def test_learns_all_terms_supported_by_labels(spark):
    # These insults are random strings generated for the test.
    insults = ["".join(Random(n).choices(ascii_lowercase, k=8)) for n in range(1_200)]
    texts = [f"{word} {n}" for n, word in enumerate(insults * 4 + ["fine"] * 20_000)]
    labels = make_df(
        spark, LABELS_SCHEMA, [(n, 1, int(n < 4_800)) for n in range(len(texts))]
    )
    model = fit_toxicity(documents(spark, texts), labels)
    assert len(model.lexicon.terms) == len(insults)
    assert drop_toxic(documents(spark, insults), model).isEmpty()


def test_all_near_matches_from_non_toxic_texts_are_allowlisted(spark):
    # These spelling variants are synthetic test data.
    neighbours = [f"numbsku{a}{b}" for a in "abcdefghij" for b in ascii_lowercase]
    texts = [f"{word} {n}" for n, word in enumerate(neighbours * 2)]
    labels = make_df(spark, LABELS_SCHEMA, [(n, 1, 0) for n in range(len(texts))])
    model = fit_toxicity(documents(spark, texts), labels, ["numbskull"])
    assert len(model.lexicon.harmless) == len(neighbours)
    assert (
        score_toxicity(documents(spark, neighbours), model)
        .filter("size(hits) > 0")
        .isEmpty()
    )


def test_classifies_held_out_sample_documents_accurately(spark):
    scored = queries.toxicity_scores(spark, sample_dir("sf0.1"))
    scores = {row.doc_id: row for row in scored.collect()}
    assert len(scores) == len(read_sample_rows("documents", "sf0.1"))
    for doc_id, row in scores.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    held_out = [
        row
        for row in read_sample_rows("labels", "sf0.1")
        if scores[row["doc_id"]].held_out
    ]
    for label, expected in [
        (0, pytest.approx(0, abs=0.01)),
        (1, pytest.approx(1, abs=0.1)),
    ]:
        predicted = [
            scores[row["doc_id"]].predicted for row in held_out if row["toxic"] == label
        ]
        assert np.mean(predicted) == expected
