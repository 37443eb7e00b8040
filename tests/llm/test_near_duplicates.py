import random
from itertools import combinations

import pytest

from panelcast.llm import near_duplicates
from panelcast.llm.components import connected_components
from panelcast.llm.jobs import near_duplicate_report
from panelcast.llm.near_duplicates import MinHashConfig, find_near_duplicate_groups
from panelcast.sql_twins import load_equivalent_sql
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpora import create_documents_df, generate_text, split_words


def reference_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def brute_force_duplicate_groups(rows, threshold_percent: int) -> list[tuple]:
    shingle_sets = {}
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in rows):
        shingle_sets[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    pairs = combinations(shingle_sets.items(), 2)
    edges = [
        (a, b)
        for (a, x), (b, y) in pairs
        if x and 100 * len(x & y) >= threshold_percent * len(x | y)
    ]
    labels = reference_connected_components(shingle_sets, edges)
    return [
        (doc_id, len(shingles), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets.items()
    ]


def make_near_duplicate_families() -> list[tuple]:
    """Generate clusters of texts by editing earlier members, so that many pairs are near any similarity threshold."""
    rng, texts = random.Random(0), []
    for cluster_id, (size, n_words) in enumerate(
        [(150, 120), (40, 40), (40, 400), (10, 12)]
    ):
        members = [generate_text(cluster_id, n_words).split()]
        for variant_id in range(size):
            words = list(rng.choice(members))
            for _ in range(rng.randint(0, 1 + n_words // 40)):
                words[rng.randrange(n_words)] = f"edit{variant_id}"
            members.append(words)
        texts += map(" ".join, members)
    texts += [
        f"{generate_text(9, 80)} {generate_text(100 + n, 2 + n)}" for n in range(40)
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


def test_report_matches_equivalent_sql(spark, corpus_dir):
    assert_matches_sql(
        near_duplicate_report(spark, corpus_dir),
        corpus_dir,
        load_equivalent_sql("near_duplicate_report"),
    )


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_much_larger_than_block_size_match_brute_force(spark, percent):
    rows = make_near_duplicate_families()
    expected = brute_force_duplicate_groups(rows, percent)
    assert 30 < sum(is_kept for *_, is_kept in expected) < len(rows) - 100
    assert_same_rows(
        find_near_duplicate_groups(
            create_documents_df(spark, rows),
            MinHashConfig(percent, block_shingles=2500),
        ),
        expected,
    )


def test_templated_pages_avoid_all_pairs_shuffle(spark, monkeypatch):
    def make_page(page_id: int, n_unique_words: int) -> str:
        return " ".join(
            [
                generate_text(0, 240),
                *(f"own{page_id}x{i}" for i in range(n_unique_words)),
            ]
        )

    def verify_spy(assignments_df, *args):
        shuffle_counts.append(
            assignments_df.selectExpr("coalesce(sum(size(tiles)), 0)").first()[0]
        )
        return original_verify(assignments_df, *args)

    # Pages with 25 unique words have a Jaccard similarity of 0.83, so only the nearly pure template page connects them.
    rows = [(n, make_page(n, 60 if n % 2 else 25)) for n in range(600)] + [
        (600, make_page(1, 58)),
        (601, make_page(601, 3)),
    ]
    shuffle_counts = []
    original_verify = near_duplicates._verified_links
    monkeypatch.setattr(near_duplicates, "_verified_links", verify_spy)
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, rows), MinHashConfig(85, block_shingles=2000)
    )
    assert_same_rows(groups_df, brute_force_duplicate_groups(rows, 85))
    assert len(shuffle_counts) == near_duplicates.MERGE_PASSES + 1 and max(
        shuffle_counts
    ) < 2 * len(rows)


def test_handles_threshold_boundary_short_texts_and_duplicate_or_null_ids(spark):
    words = generate_text(1, 104).split()
    rows = [
        *[(1, " ".join(words)), (2, " ".join(words[:84])), (3, " ".join(words[21:]))],
        *[(4, "A b"), (5, " a\tB\n"), (6, "a b c"), (7, ""), (8, None), (9, " ")],
        *[(10, "a b"), (10, "a b"), (11, "x"), (11, "a b c"), (12, "X"), (None, "a b")],
    ]
    expected = [
        *[(1, 100, 1, True), (2, 80, 1, False), (3, 79, 3, True)],
        *[
            (4, 1, 4, True),
            (5, 1, 4, False),
            (6, 1, 6, True),
            (7, 0, 7, True),
            (8, 0, 8, True),
            (9, 0, 9, True),
        ],
        *[(10, 1, 4, False)] * 2,
        *[
            (11, 1, 6, False),
            (11, 1, 6, False),
            (12, 1, 6, False),
            (None, 1, None, True),
        ],
    ]
    assert_same_rows(
        find_near_duplicate_groups(create_documents_df(spark, rows)), expected
    )


def test_connected_components_on_long_path_and_random_graph(spark):
    rng = random.Random(1)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((rng.randrange(200, 500), rng.randrange(200, 500)) for _ in range(200)),
    ]
    expected = [
        (node, label)
        for node, label in reference_connected_components(range(500), edges).items()
        if node != label
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "node long, other long")),
        expected,
    )


def test_empty_corpus_returns_no_rows(spark, empty_dir):
    assert near_duplicate_report(spark, empty_dir).collect() == []
