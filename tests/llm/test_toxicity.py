from __future__ import annotations

import random
from collections import Counter
from itertools import product

import pytest

from cardpulse.llm.lexicon import Lexicon, Matcher, normalize_words
from cardpulse.llm.toxicity import (
    STARTER_LEXICON,
    THRESHOLD,
    learn_lexicon,
    score_toxicity,
    remove_toxic_documents,
)
from tests.compare import to_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    prose,
)

LABELS_SCHEMA = "doc_id long, is_toxic boolean"


def find_matching_entries(
    text,
    entries=("idiot", "loser", "trash", "scum*", "go away"),
    exceptions=("trash can*", "idiot proof"),
):
    return {
        entries[index]
        for index in Matcher(entries, exceptions).densities(normalize_words(text))
    }


# The insults are synthetic test data.
@pytest.mark.parametrize(
    "text, entries",
    [
        ("You IDIOT!!", {"idiot"}),
        ("1d10t, tr@sh and $cum", {"idiot", "trash", "scum*"}),
        ("what a 1o5er!", {"loser"}),
        ("\u0456d\u0456\u043et", {"idiot"}),
        ("ìdí\u200bót \uff54\uff52\uff41\uff53\uff48", {"idiot", "trash"}),
        ("idiot$$$ trash###", {"idiot", "trash"}),
        ("scumbags, go\n  away", {"scum*", "go away"}),
        ("closer to idiotic, version 10537", set()),
        ("idiot-proof trash cans", set()),
        ("trash in the trash can", {"trash"}),
    ],
)
def test_matcher_detects_obfuscated_terms_and_skips_exceptions(text, entries):
    assert find_matching_entries(text) == entries


@pytest.mark.parametrize(
    "text, folded",
    [
        ("$5 or 12, not 5$ or 4ever", "or not ss or aever"),
        ("@home w!n wow! no!!way", "home win wow no way"),
        ("ca$h pa$$ big$$$deal $", "cash pass big deal s"),
        ("5! 5!x snake_case", "six snake case"),
        (
            "Straße\N{EM DASH}ÉTÉ\N{FULLWIDTH EXCLAMATION MARK} 日本\N{IDEOGRAPHIC FULL STOP}",
            "strasse ete 日本",
        ),
    ],
)
def test_symbols_and_digits_map_to_letters_only_within_words(text, folded):
    assert normalize_words(text) == folded.split()


def test_matcher_densities_match_word_counts():
    tokens = prose(random.Random(12), 3000, "ab").split()
    entries = ["a", "ab", "abb*"]
    counts = Counter(tokens)
    expected = [
        counts["a"],
        counts["ab"],
        sum(count for word, count in counts.items() if word.startswith("abb")),
    ]
    assert Matcher(entries, []).densities(tokens) == {
        n: 100 * count / 3100 for n, count in enumerate(expected)
    }
    assert Matcher([], []).densities(tokens) == {}


def test_scores_depend_on_weight_and_length_without_truncating_long_texts(spark):
    filler = "word " * 100_000
    rows = list(
        enumerate(
            [
                "idiot",
                "fool",
                f"idiot {filler}",
                filler + "idiot " * 2000,
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    documents_df = make_documents_df(spark, [*rows, rows[0], (None, "idiot")])
    scored_df = score_toxicity(documents_df, Lexicon({"idiot": 8.0, "fool": 2.0}))
    scores = dict(to_sorted_rows(scored_df, "doc_id", "toxicity"))
    assert (
        scored_df.columns == documents_df.columns and scored_df.count() == len(rows) + 2
    )
    assert (
        1
        >= scores[3]
        > scores[0]
        == scores[None]
        > THRESHOLD
        > scores[1]
        > scores[2]
        > scores[4]
        == scores[5]
        > 0
    )
    assert {
        row[0]
        for row in to_sorted_rows(
            remove_toxic_documents(documents_df, Lexicon({"idiot": 8.0}))
        )
    } == {1, 2, *range(4, 10)}


def test_learned_lexicon_classifies_held_out_texts_with_unseen_suffixes(spark):
    rng = random.Random(13)
    insults = [
        " ".join(f"zorv{prose(rng, 1)}" for _ in range(3)) if n % 5 == 0 else ""
        for n in range(600)
    ]
    texts = [
        f"{prose(rng, 80)} {'clown ' * (n % 3)}{insult}"
        for n, insult in enumerate(insults)
    ]
    documents_df = make_documents_df(spark, enumerate(texts))
    labels = [(n, n % 5 == 0) for n in range(300)] + [
        (0, True),
        (301, None),
        (None, True),
        (9999, True),
    ]
    lexicon = learn_lexicon(
        documents_df, spark.createDataFrame(labels, LABELS_SCHEMA), max_examples=250
    )
    assert (
        lexicon.weights["zorv*"] > 0
        and lexicon.weights.get("clown", 0) < STARTER_LEXICON.weights["clown"]
    )
    assert {
        row[0] for row in to_sorted_rows(remove_toxic_documents(documents_df, lexicon))
    } == {n for n in range(600) if n % 5}


def test_learns_rare_insults_despite_near_duplicates_of_long_toxic_text(spark):
    # The insults and the long text are synthetic test data.
    rng = random.Random(17)
    insults = ["zorvat", "quixnol", "wumpry"]
    long_text = prose(rng, 3000, "abcdefghijkmnop")
    texts = [
        f"{prose(rng, 80)} {insults[n % 3] if n % 5 == 0 else ''}" for n in range(600)
    ]
    documents_df = make_documents_df(
        spark,
        enumerate(
            [*texts, *(apply_random_edits(rng, long_text, 5) for _ in range(300))]
        ),
    )
    labels = [(n, n % 5 == 0) for n in range(300)] + [
        (n, True) for n in range(600, 900)
    ]
    lexicon = learn_lexicon(documents_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert lexicon.weights.keys() >= set(insults) and lexicon.weights.keys().isdisjoint(
        long_text.split()
    )
    held_out_df = documents_df.where("doc_id BETWEEN 300 AND 599")
    assert {
        row[0] for row in to_sorted_rows(remove_toxic_documents(held_out_df, lexicon))
    } == {n for n in range(300, 600) if n % 5}


def test_learns_every_insult_in_large_vocabulary(spark):
    # The insults are synthetic test data.
    rng = random.Random(18)
    insults = ["".join(letters) for letters in product("mnopqrstuvw", repeat=3)]
    toxic_texts = [f"{prose(rng, 3)} {insult}" for insult in insults * 5]
    texts = [*toxic_texts, *(prose(rng, 100) for _ in range(2500))]
    labels_df = spark.createDataFrame(
        [(n, n < len(toxic_texts)) for n in range(len(texts))], LABELS_SCHEMA
    )
    assert learn_lexicon(
        make_documents_df(spark, enumerate(texts)), labels_df
    ).weights.keys() >= set(insults)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_falls_back_to_starter_lexicon_without_both_classes(spark, rows):
    documents_df = make_documents_df(spark, rows)
    assert (
        learn_lexicon(documents_df, spark.createDataFrame([(1, False)], LABELS_SCHEMA))
        == STARTER_LEXICON
    )
    assert len(score_toxicity(documents_df).collect()) == len(rows)
