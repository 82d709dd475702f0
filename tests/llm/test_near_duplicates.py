"""Near-duplicate groups against a comparison of all pairs."""

from itertools import combinations
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list

from neighborframe.llm import jobs
from neighborframe.llm import near_duplicates as module
from neighborframe.llm.components import connected_components
from neighborframe.llm.minhash import MinHash
from neighborframe.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from neighborframe.operators.small import create_local_df
from neighborframe.sources.tables import read_table
from tests.llm.corpus import TextGenerator, documents, sort_rows, collect_sorted_tuples


def brute_force_groups(rows, n, percent):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
        }

    sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    group = {doc_id: doc_id for doc_id, _ in rows}
    for (a, left), (b, right) in combinations(
        [s for s in sets if s[0] is not None and s[1]], 2
    ):
        shared = len(left & right)
        if 100 * shared >= percent * (len(left) + len(right) - shared):
            low, high = sorted((group[a], group[b]))
            group = {
                key: low if value == high else value for key, value in group.items()
            }
    return sort_rows((i, len(own), group[i], group[i] == i) for i, own in sets)


def make_edge_case_rows():
    write = TextGenerator(1)
    long, text = write.prose(60_000), write.prose(200)
    return [
        *[
            (1, None),
            (2, ""),
            (3, " \n\t"),
            (4, "two words"),
            (5, "TWO\twords "),
            (6, "two"),
        ],
        *[(7, long), (8, write.edited(long, 300)), (9, long[:3000])],
        *[
            (10, text),
            (10, text),
            (-(2**62), text),
            (None, text),
            (11, write.edited(text, 2)),
        ],
        *[
            (12, "one id with"),
            (12, "two different texts"),
            (13, "two different texts"),
        ],
    ]


def test_the_job_equals_brute_force(spark, data_dir):
    rows = collect_sorted_tuples(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_tuples(
        jobs.near_duplicate_groups(spark, data_dir)
    ) == brute_force_groups(rows, 3, 85)


def test_odd_rows_and_the_exact_threshold(spark):
    # 80 of 100 shingles are just enough, and 79 of 100 are not.
    stems = [(20, "a", 104), (21, "a", 84), (22, "b", 104), (23, "b", 83)]
    rows = make_edge_case_rows() + [
        (i, " ".join(f"{s}{n}" for n in range(size))) for i, s, size in stems
    ]
    found = collect_sorted_tuples(find_near_duplicates(documents(spark, rows)))
    assert found == brute_force_groups(rows, 5, 80)
    assert {(21, 80, 20, False), (23, 79, 23, True)} <= set(found)


def test_a_crowd_keeps_every_link_and_meets_only_its_strays(spark):
    write = TextGenerator(2)
    text = write.prose(150)
    texts = [write.edited(text, 5), *(write.edited(text, 1) for _ in range(200))]
    for _ in range(15):
        texts.append(write.edited(texts[-1], 2))
    texts += [f"{text} {write.prose(60)}" for _ in range(30)]
    rows, tiled = list(enumerate(texts)), []
    in_tiles = module._in_tiles
    links_to_hubs = module._links_to_hubs

    def watched(*arguments):
        tiled.append(in_tiles(*arguments))
        return tiled[-1]

    def crowd_only(*arguments):
        return links_to_hubs(*arguments).filter("doc_id <= 150")

    with mock.patch.multiple(module, _in_tiles=watched, _links_to_hubs=crowd_only):
        found = find_near_duplicates(documents(spark, rows), block_shingles=20_000)
    assert collect_sorted_tuples(found) == brute_force_groups(rows, 5, 80)
    tiles = (
        tiled[0]
        .groupBy("bucket", "left", "right")
        .agg(collect_list("doc_id"))
        .collect()
    )
    # Every tile is small and holds a stray. Documents that only share a passage are in none.
    assert tiles and all(len(ids) < 120 and 150 < max(ids) <= 215 for *_, ids in tiles)


@pytest.mark.parametrize(("own_words", "groups"), [(13, 2), (10, 1)])
def test_two_crowds_meet_only_if_their_members_could_be_alike(spark, own_words, groups):
    def text(crowd, *more):
        words = [f"{crowd if n < own_words else 'w'}{n}" for n in range(100)]
        return " ".join([*words, *more])

    def within_crowds(members, sets, minhash):
        return spark.range(120).selectExpr("id AS doc_id", "id % 2 AS hub")

    def watched(*arguments):
        tiled.append(in_tiles(*arguments))
        return tiled[-1]

    rows = [(n, text("ab"[n % 2], f"x{n}")) for n in range(120)] + [(120, text("b"))]
    in_tiles, tiled = module._in_tiles, []
    with mock.patch.multiple(module, _in_tiles=watched, _links_to_hubs=within_crowds):
        found = find_near_duplicates(
            documents(spark, rows), MinHash(1), block_shingles=10_000
        )
    assert collect_sorted_tuples(found) == brute_force_groups(rows, 1, 80)
    assert found.filter("kept").count() == groups
    tiles = (
        tiled[0].groupBy("bucket", "left", "right").agg(F.max("doc_id").alias("last"))
    )
    assert tiles.filter("last < 120").isEmpty() == (groups == 2)


def test_one_row_of_each_group_stays_with_its_columns(spark):
    docs = documents(spark, make_edge_case_rows())
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert collect_sorted_tuples(kept, "doc_id") == sort_rows(
        zip([1, 2, 3, 4, 6, 7, 9, -(2**62), None, 12])
    )


def test_components_of_a_shuffled_path_and_a_star(spark):
    path = TextGenerator(3).sample(range(40), 40)
    links = [
        *zip(path, path[1:]),
        *((99, n) for n in range(50, 99)),
        (7, 7),
        (None, 3),
        (99, 50),
    ]
    found = connected_components(create_local_df(spark, links, "a bigint, b bigint"))
    expected = dict.fromkeys(range(1, 40), 0) | dict.fromkeys(range(51, 100), 50)
    assert dict(found.collect()) == expected


def test_signatures_estimate_similarity():
    minhash = MinHash(shingle_words=1, bands=200)
    words = [f"w{n}" for n in range(400)]
    sketch = minhash.sketch(pa.array([" ".join(words[:300]), " ".join(words[100:])]))
    left, right = minhash.signatures(sketch["signature"])
    assert (left == right).mean() == pytest.approx(0.5, abs=0.05)
    assert not minhash.may_be_alike(left, right)
