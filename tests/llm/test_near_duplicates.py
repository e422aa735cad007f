import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rimcast.llm import near_duplicates, rebanding
from rimcast.llm.components import connected_components
from rimcast.llm.joins import BROADCAST_LIMIT_KEY
from rimcast.llm.minhash import MinHash
from rimcast.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    ascii_lower,
    documents,
    generate_words,
    make_edge_case_rows,
    words_of,
)
from tests.support import (
    assert_same_rows,
    configured,
    make_df,
    collect_sorted_rows,
    total_shuffle_bytes,
    task_metrics,
)


def find_connected_components(nodes, links):
    groups = {node: {node} for node in nodes}
    for one, other in links:
        if groups[one] is not groups[other]:
            groups[one] |= groups[other]
            groups.update(dict.fromkeys(groups[other], groups[one]))
    return {node: min(group) for node, group in groups.items()}


def brute_force_clusters(rows):
    sets = {}
    for doc_id, text in rows:
        words = words_of(ascii_lower(text))
        sets[doc_id] = {
            tuple(words[at : at + 5]) for at in range(max(len(words) - 4, bool(words)))
        }
    links = [
        (a, b)
        for a, b in combinations(sets, 2)
        if 0 < 3 * len(sets[a] | sets[b]) <= 4 * len(sets[a] & sets[b])
    ]
    return [
        (node, len(sets[node]), least, node == least)
        for node, least in find_connected_components(sets, links).items()
    ]


def make_edge_case_corpus():
    """Copies around the threshold with no original among them, a drifting chain, boilerplate and short texts."""
    rng, base, chain, passage = random.Random(7), *(
        generate_words(120, seed) for seed in range(3)
    )

    def edited(words, edits):
        places = set(rng.sample(range(0, len(words), 6), edits))
        return [f"{word}!" if at in places else word for at, word in enumerate(words)]

    texts = [edited(base, rng.randrange(2, 7)) for _ in range(150)]
    texts += [chain := edited(chain, 2) for _ in range(25)]
    texts += [
        passage + generate_words(rng.randrange(10, 70), seed)
        for seed in range(100, 160)
    ]
    texts += [texts[0]] * 20 + [
        base[:34],
        base[:44],
        base[:58],
        ["a", "b"],
        ["A", "b"],
        ["b", "a"],
        ["é"],
        ["É"],
        [],
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    "block_docs, limit",
    [(128, "1000000"), (7, "0")],
    ids=["large blocks", "small blocks"],
)
def test_no_link_is_lost_in_crowded_buckets(spark, block_docs, limit):
    rows = make_edge_case_corpus()
    with configured(spark, {BROADCAST_LIMIT_KEY: limit}):
        found = find_near_duplicates(documents(spark, rows), block_docs=block_docs)
        assert_same_rows(collect_sorted_rows(found), brute_force_clusters(rows))


def generate_product_pages(count, choices=20, seed=0):
    """One template of 200 words, in which every 16th is one of a few that belong to its place.

    Every hundredth page shares eight of the thirteen with the page before it, which is just enough for a link.
    """
    rng = random.Random(seed)
    template = generate_words(200, seed)
    fillings = []
    for number in range(count):
        kept = fillings[-1][:8] if number % 100 == 99 else []
        fillings.append(kept + rng.choices(range(choices), k=13 - len(kept)))
    form = " ".join(word + "{}" * (at % 16 == 4) for at, word in enumerate(template))
    return [(number, form.format(*own)) for number, own in enumerate(fillings)]


def find_components_by_matrix(rows):
    """The same as ``brute_force``, for many texts with few different shingles."""
    columns, cells = {}, []
    for number, words in enumerate(text.split() for _, text in rows):
        cells += [
            (number, columns.setdefault(run, len(columns)))
            for run in zip(*(words[at:] for at in range(5)))
        ]
    has = np.zeros((len(rows), len(columns)), np.float32)
    has[tuple(np.transpose(cells))] = 1
    sizes = has.sum(axis=1)
    links = np.argwhere(
        np.triu(7 * (has @ has.T) >= 3 * (sizes + sizes[:, None]), 1)
    ).tolist()
    return sorted(find_connected_components(range(len(rows)), links).items())


XFAIL_SUPERLINEAR_GROWTH = pytest.mark.xfail(
    reason="from 1,500 pages on, the screened pairs grow 2.55-fold per doubling"
)


@pytest.mark.parametrize(
    "count", [2000, pytest.param(1500, marks=XFAIL_SUPERLINEAR_GROWTH)]
)
def test_pages_from_one_template_cost_far_less_than_all_their_pairs(
    spark, event_log, monkeypatch, count
):
    def counting_pairs(name):
        def counted(members, *arguments, work=getattr(near_duplicates, name)):
            tiles = members.selectExpr("explode(tiles)").groupBy("col").count()
            tiles_of[name].append(
                tiles.selectExpr("coalesce(sum(count * (count - 1) / 2), 0)")
            )
            return work(members, *arguments)

        monkeypatch.setattr(near_duplicates, name, counted)

    counting_pairs("screen_tiles")
    counting_pairs("_compare")
    costs = []
    for rows in (generate_product_pages(count), generate_product_pages(4 * count)):
        tiles_of = {"screen_tiles": [], "_compare": []}
        with task_metrics(spark, event_log) as metrics:
            found = sorted(
                collect_sorted_rows(
                    find_near_duplicates(documents(spark, rows)),
                    "doc_id",
                    "component_id",
                )
            )
        assert found == find_components_by_matrix(rows)
        costs.append(
            [
                total_shuffle_bytes(metrics),
                *(sum(one.first()[0] for one in own) for own in tiles_of.values()),
            ]
        )
    assert sum(doc_id != component for doc_id, component in found) >= len(rows) // 100
    assert (
        max(np.divide(costs[1], costs[0])) <= 2.5**2
        and max(costs[1][1:]) < 0.06 * len(rows) ** 2 / 2
    )


def test_banding_again_loses_no_link_between_bare_and_filled_templates(spark):
    rng, texts = random.Random(2), []
    for _, page in generate_product_pages(1400, choices=9):
        blanks = set(
            rng.sample(range(4, 200, 16), rng.choice([0] * 40 + [2, 4, 6, 8, 10, 13]))
        )
        texts.append(
            " ".join(
                "blank" if at in blanks else word
                for at, word in enumerate(page.split())
            )
        )
    rows = list(enumerate(texts))
    found = find_near_duplicates(documents(spark, rows), block_docs=50)
    assert sorted(
        collect_sorted_rows(found, "doc_id", "component_id")
    ) == find_components_by_matrix(rows)


def test_banding_again_loses_no_link_between_texts_that_each_lack_part_of_the_core(
    spark,
):
    rng = random.Random(3)
    sentences = [" ".join(generate_words(8, seed)) for seed in range(20)]
    rows = [
        (number, " ".join(one for one in sentences if rng.random() < 0.7))
        for number in range(1200)
    ]
    found = find_near_duplicates(documents(spark, rows), block_docs=50)
    assert sorted(
        collect_sorted_rows(found, "doc_id", "component_id")
    ) == find_components_by_matrix(rows)


def test_members_at_the_lowest_floor_still_give_a_plan_that_rarely_misses_a_link(spark):
    """Their longest bands would number more than 64 bits can hold."""
    rng = np.random.default_rng(0)
    minhash = MinHash()
    ids = np.arange(600)
    members = {
        "id": ids,
        "component": ids,
        "places": ids * 0 + 1,
        "group": ids * 0,
        "main": ids * 0,
    }
    profiles = pa.table(
        members
        | {"floor": np.where(ids < 10, 5, 50), "changes": [rng.bytes(240) for _ in ids]}
    )
    (plan,) = rebanding._plan_bands(spark.createDataFrame(profiles), minhash).collect()
    floor = plan.least_floor / 100
    missed = (1 - floor**plan.rows) ** plan.short * (
        1 - floor ** (plan.rows + 1)
    ) ** plan.long
    assert missed <= minhash.miss_probability and plan.short + plan.long < len(ids)


def test_unrelated_texts_that_share_an_id_all_stay(spark):
    one, two, three = (" ".join(generate_words(60, seed)) for seed in range(3))
    rows = [
        (1, one),
        (7, f"{one} more"),
        (7, two),
        (7, two),
        (7, three),
        (7, None),
        (7, None),
        (8, f"{three} more"),
    ]
    kept = collect_sorted_rows(
        drop_near_duplicates(documents(spark, rows)), "doc_id", "text"
    )
    assert_same_rows(kept, [(1, one), (7, two), (7, three), (7, None)])


def test_odd_rows_and_clashing_columns(spark):
    rows = make_edge_case_rows()
    near_long_text = (910, rows[5][1] + " end")
    same_as_no_id = (911, rows[1][1])
    same_as_second_text = (912, rows[9][1])
    extra = ("kept", "id", "count", "_place", "_identity", "leader", "a.b")
    docs = documents(
        spark, [*rows, near_long_text, same_as_no_id, same_as_second_text], extra
    )
    found = collect_sorted_rows(
        find_near_duplicates(docs), "doc_id", "component_id", "kept"
    )
    linked = [(910, 904, False), (911, 911, True), (912, 906, False)]
    assert_same_rows(found, [(row[0], row[0], True) for row in rows] + linked)
    kept = drop_near_duplicates(
        docs.select("text", *(f"`{name}`" for name in docs.columns if name != "text"))
    )
    assert kept.columns[:2] == ["text", "doc_id"]
    assert collect_sorted_rows(kept, *docs.columns) == collect_sorted_rows(
        documents(spark, [*rows[:7], *rows[8:], same_as_no_id], extra)
    )


def test_an_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_minima_agree_as_often_as_the_sets_do_and_independently_of_each_other():
    minhash = MinHash()
    vocabulary = [f"w{number}" for number in range(2000 * 44)]
    texts = [
        " ".join(vocabulary[at : at + length])
        for at in range(0, len(vocabulary), 44)
        for length in (34, 44)
    ]
    signatures = np.frombuffer(
        b"".join(minhash.signatures(minhash.shingle_sets(pa.array(texts)))), "<u2"
    )
    one, other = signatures.reshape(-1, 2, minhash.bands, minhash.rows).swapaxes(0, 1)
    shared_bands = (one == other).all(axis=2).sum(axis=1)
    assert (one == other).mean() == pytest.approx(0.75, abs=0.005)
    assert (shared_bands.mean(), shared_bands.std()) == pytest.approx(
        (50 * 0.75**5, 3.0), abs=0.25
    )
    assert shared_bands.min() > 0


def test_components_of_paths_stars_and_random_links(spark):
    rng = random.Random(1)
    path = rng.sample(range(1000, 1100), 100)
    links = [
        *zip(path, path[1:]),
        *((9000, leaf) for leaf in range(2000, 2300)),
        (5000, 5000),
    ]
    links += 2 * [(rng.randrange(200), rng.randrange(200)) for _ in range(130)]
    least = find_connected_components({node for link in links for node in link}, links)
    found = connected_components(
        make_df(spark, {"one": "bigint", "other": "bigint"}, [*links, (None, 3)])
    )
    assert_same_rows(
        collect_sorted_rows(found),
        [pair for pair in least.items() if pair[0] != pair[1]],
    )
