"""Tests for entity mention linking. The names and texts are synthetic."""

import random
from collections import Counter

import regex

from strataloom.plans.knowledge_graph import link_mentions
from tests.support import to_multiset, table
from tests.test_graph_jobs import TEXTS_SCHEMA, documents, node

TOKEN_PATTERN = regex.compile(r"[\p{L}\p{M}\p{N}]+|[^_\p{White_Space}]")


def reference_mentions(texts: list[str], entities: list[str]) -> Counter:
    entity_by_tokens = {
        tuple(TOKEN_PATTERN.findall(entity)): entity
        for entity in sorted(entities, reverse=True)
    }
    mentions = Counter()
    for doc_id, text in enumerate(texts):
        tokens, pos = list(TOKEN_PATTERN.finditer(text)), 0
        while pos < len(tokens):
            ngrams = (
                tuple(token[0] for token in tokens[pos : pos + size])
                for size in range(1, 8)
            )
            if longest_match := max(
                (ngram for ngram in ngrams if ngram in entity_by_tokens),
                key=len,
                default=(),
            ):
                start = tokens[pos].start()
                end = tokens[pos + len(longest_match) - 1].end()
                mentions[
                    doc_id, start + 1, text[start:end], entity_by_tokens[longest_match]
                ] += 1
            pos += len(longest_match) or 1
    return mentions


def test_mentions_match_reference_implementation_with_auto_broadcast_disabled(
    spark, folder, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(5)
    fragments = ["a", "b", "A", "é", "🔧", ".", " ", " ", " ", "_", "\xa0\n"]
    entities = [
        "".join(rng.choices(fragments, k=rng.randint(2, 7))).replace(" ", "_")
        for _ in range(60)
    ]
    texts = [
        "".join(rng.choices(fragments, k=size))
        for size in [0, 1, 60_000, *range(2, 200)]
    ]
    texts.append("a b" + " " * 50_000)
    graph_df = documents(spark, (1, [node(entity) for entity in entities], None))
    mentions_df = link_mentions(
        table(spark, TEXTS_SCHEMA, [*enumerate(texts), (-1, None)]), graph_df, folder
    )
    assert to_multiset(mentions_df.drop("entity_type")) == reference_mentions(
        texts, entities
    )


def test_long_chain_of_overlapping_matches_is_resolved_left_to_right(spark, folder):
    entities = ["la_la_la", "la_di"]
    texts = ["la " * size + "di" for size in (1, 255, 256, 257, 258, 513, 100_000)]
    graph_df = documents(spark, (1, [node(entity) for entity in entities], None))
    mentions_df = link_mentions(
        table(spark, TEXTS_SCHEMA, list(enumerate(texts))), graph_df, folder
    )
    assert to_multiset(mentions_df.drop("entity_type")) == reference_mentions(
        texts, entities
    )


def test_spellings_and_types_are_chosen_by_distinct_document_count(spark, folder):
    graph_df = documents(
        spark,
        (
            1,
            [
                node("Ann  Lee", "Robot"),
                node("Ann  Lee", "Robot"),
                node("Ann Lee", "Team"),
                None,
                node(None),
            ],
            None,
        ),
        (
            1,
            [
                node("Ann  Lee", "Robot"),
                node("Ann Lee", "Team"),
                node("_", "Nothing"),
                node("Lee Ltd", ""),
            ],
            None,
        ),
        (2, [node("Ann_Lee", "Person"), node("Ann Lee", "")], None),
        (3, None, None),
    )
    texts_df = table(spark, TEXTS_SCHEMA, [(7, "Ann\nLee Ltd, ann lee and Lee Ltd")])
    expected = {
        (7, 1, "Ann\nLee", "Ann_Lee", "Person"): 1,
        (7, 26, "Lee Ltd", "Lee_Ltd", None): 1,
    }
    assert to_multiset(link_mentions(texts_df, graph_df, folder)) == expected
    assert not to_multiset(link_mentions(texts_df, graph_df.limit(0), folder))
