"""Test pair counts, connected components, tag expansion and word centrality against brute force."""

import random
from collections import Counter, defaultdict
from itertools import combinations, count, pairwise

from postpulse.operators import hashtags
from postpulse.operators.cooccurrence import pair_counts
from postpulse.operators.graphs import connected_components
from postpulse.plans import sql_parts as sql
from postpulse.plans.topics import expand_topic_tags
from postpulse.plans.words import topic_keyword_rank
from postpulse.runtime import create_local_dataframe
from tests.support import assert_rows, rows, run_sql


def test_pair_counts_handles_itemsets_larger_than_block_size(spark):
    rng = random.Random(1)
    itemsets = [
        rng.sample(range(400), size)
        for size in (0, 1, 2, 63, 64, 65, 129, 300, *[3] * 200)
    ]
    itemsets += [itemsets[5]] * 2
    totals = Counter(item for items in itemsets for item in items)
    cooccurrences = Counter(
        pair for items in itemsets for pair in combinations(sorted(items), 2)
    )
    df = create_local_dataframe(
        spark, ([items] for items in itemsets), "items ARRAY<INT>"
    )
    for min_support in (1, 2, 4):
        expected = [
            (a, b, n, totals[a], totals[b])
            for (a, b), n in cooccurrences.items()
            if n >= min_support
        ]
        assert_rows(pair_counts(df, min_support), expected)


def test_pair_counts_avoids_pair_explosion_on_large_itemset(spark):
    size = 60_000
    itemsets = [list(range(size)), *([item, item + 1] for item in range(0, size, 2))]
    df = create_local_dataframe(
        spark, ([items] for items in itemsets), "items ARRAY<INT>"
    )
    assert_rows(pair_counts(df, 2), [(*pair, 2, 2, 2) for pair in itemsets[1:]])


def test_connected_components_of_long_chain_star_and_cycle(spark):
    nodes = random.Random(1).sample(range(1000), 700)
    chain = nodes[:400]
    star = nodes[400:690]
    cycle = nodes[690:]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *pairwise(cycle + cycle),
    ]
    components_df = connected_components(
        create_local_dataframe(spark, edges, "a INT, b INT")
    )
    assert_rows(
        components_df,
        [(node, min(group)) for group in (chain, star, cycle) for node in group],
    )


def expand_seed_tags(tag_sets, seeds):
    totals = Counter(tag for tags in tag_sets for tag in tags)
    topic_tags = dict.fromkeys(seeds, (0, None))
    for iteration in count(1):
        support = Counter(
            tag
            for tags in tag_sets
            if tags & topic_tags.keys()
            for tag in tags - topic_tags.keys()
        )
        new_tags = {
            tag: (iteration, n)
            for tag, n in support.items()
            if n >= 3 and 4 * n >= totals[tag]
        }
        if not new_tags:
            return topic_tags
        topic_tags |= new_tags


def test_tag_expansion_matches_reference(spark, data_dir):
    tag_rows = rows(
        run_sql(data_dir, f"SELECT {sql.HASHTAGS} FROM posts WHERE text IS NOT NULL")
    )
    tag_sets = [set(tags) for (tags,) in tag_rows]
    seeds_sql = "SELECT label, list(lower(tag)) FROM topic_tags WHERE tag IS NOT NULL GROUP BY label"
    expected = [
        (label, tag, *tag_stats)
        for label, tags in rows(run_sql(data_dir, seeds_sql))
        for tag, tag_stats in expand_seed_tags(tag_sets, tags).items()
    ]
    assert_rows(expand_topic_tags(spark, data_dir), expected)


def test_tag_expansion_accumulates_support_across_iterations(spark):
    texts = ["#a #b"] * 3 + ["#b #c"] * 3 + ["#a #b #d", "#b #d", "#c #d"]
    texts += ["#a #e"] * 3 + ["#e"] * 10
    expanded_df = hashtags.expand_topic_tags(
        create_local_dataframe(spark, ([text] for text in texts), "text STRING"),
        create_local_dataframe(spark, [("topic", "#A")], "label STRING, tag STRING"),
    )
    assert_rows(
        expanded_df.drop("label"),
        [("#a", 0, None), ("#b", 1, 4), ("#c", 2, 3), ("#d", 3, 3)],
    )


def test_keyword_rank_matches_reference_pagerank(spark, data_dir):
    stop_words = {
        word
        for (word,) in rows(
            run_sql(data_dir, f"WITH {sql.STOP_WORDS} FROM stop_and_noise")
        )
    }
    topic_words_sql = (
        f"SELECT {sql.words('lower(text)')} FROM posts WHERE {sql.IS_ABOUT_TOPIC}"
    )
    graph = defaultdict(Counter)
    for (words,) in rows(run_sql(data_dir, topic_words_sql)):
        for a, b in pairwise(word for word in words if word not in stop_words):
            if a != b:
                graph[a][b] += 1
                graph[b][a] += 1
    weighted_degrees = {word: weights.total() for word, weights in graph.items()}
    scores = dict.fromkeys(graph, 1 / len(graph))
    for _ in range(20):
        scores = {
            word: 0.15 / len(graph)
            + 0.85
            * sum(
                scores[neighbor] * n / weighted_degrees[neighbor]
                for neighbor, n in weights.items()
            )
            for word, weights in graph.items()
        }
    expected = [(word, weighted_degrees[word], scores[word]) for word in graph]
    assert_rows(topic_keyword_rank(spark, data_dir), expected)
