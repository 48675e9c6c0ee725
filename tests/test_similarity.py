import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, permutations

import pytest

from codeweft.operators import overlap, similarity, usage
from codeweft.operators.edit_distance import edit_distance_join
from codeweft.plans import insights
from codeweft.plans.scopes_sql import LIBRARY, VISIBLE
from tests.support import to_multiset, to_sorted_rows, run_sql


def generate_near_duplicate_sets(seed: int) -> dict[str, set[str]]:
    """Generate families of near-duplicate sets of varying size. A third share one hot key."""
    rng, sets = random.Random(seed), {}
    for family in range(30):
        size = rng.choice([1, 2, 4, 5, 9, 10, 20, 70])
        base = rng.sample(range(150), size)
        for variant in range(6):
            retained = rng.sample(base, size - rng.randint(0, size // 5))
            added = rng.sample(range(150), rng.randint(0, 1)) + [-1] * (family % 3 == 0)
            sets[f"{family}.{variant}"] = set(map(str, retained + added))
    return sets


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1])
def test_similar_sets_match_brute_force(spark, many_partitions, monkeypatch, threshold):
    monkeypatch.setattr(similarity, "ITEMS_PER_CHUNK", 4)
    sets = generate_near_duplicate_sets(seed=5)
    members = [
        ("p", name, len(items), item) for name, items in sets.items() for item in items
    ]
    members = spark.createDataFrame(members, ["pool", "set_id", "size", "item"])

    expected = Counter()
    for a, b in combinations(sorted(sets), 2):
        jaccard = Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        expected[a, b, round(float(jaccard), 9)] += jaccard >= Fraction(str(threshold))
    assert to_multiset(similarity.find_similar_sets(members, threshold)) == expected


@pytest.mark.parametrize("crowd", [2, 1000])
def test_list_families_match_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(similarity, "FAMILIES_PER_BUCKET", crowd)
    rng = random.Random(8)
    sets = generate_near_duplicate_sets(seed=8)
    sets |= {
        f"copy {n}": set(map(str, rng.sample(range(200, 230), 25))) for n in range(120)
    }
    families = {name: {name} for name in sets}
    for a, b in combinations(sets, 2):
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
            families |= dict.fromkeys(
                families[a] | families[b], families[a] | families[b]
            )

    rows = [(f"l/{name}", code) for name, codes in sets.items() for code in codes]
    result_df = overlap.find_list_families(
        spark.createDataFrame(rows, ["list_path", "code"]), 0.8
    )
    assert to_sorted_rows(result_df) == sorted(
        (f"l/{n}", f"l/{min(members)}", len(members)) for n, members in families.items()
    )


def test_companion_codes_match_brute_force_with_skewed_list_sizes(
    spark, many_partitions
):
    sets = generate_near_duplicate_sets(seed=6) | {
        "everything": set(map(str, range(3000)))
    }
    lists_by_code = defaultdict(set)
    for name, codes in sets.items():
        for code in codes:
            lists_by_code[code].add(name)
    expected = []
    for a, b in permutations(
        [code for code in lists_by_code if len(lists_by_code[code]) >= 5], 2
    ):
        shared_count = len(lists_by_code[a] & lists_by_code[b])
        if shared_count >= 5 and 5 * shared_count >= 4 * len(lists_by_code[a]):
            expected.append((a, b, shared_count))

    rows = [(name, code) for name, codes in sets.items() for code in codes]
    result_df = overlap.find_companion_codes(
        spark.createDataFrame(rows, ["list_path", "code"]), 5, 0.8
    )
    assert expected and to_sorted_rows(
        result_df, "code", "companion", "both_lists"
    ) == sorted(expected)


def compute_edit_distance(a: str, b: str) -> int:
    prev_row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        row = [i]
        for j, char_b in enumerate(b):
            row.append(
                min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
        prev_row = row
    return prev_row[-1]


@pytest.mark.parametrize(("edits", "pairs_per_name"), [(2, 64), (2, 1), (1, 1)])
def test_edit_distance_join_matches_brute_force(spark, edits, pairs_per_name):
    rng = random.Random(edits)

    def generate_name() -> str:
        stem = "".join(rng.choices("abcdé😀", k=rng.choice([1, 2, 3, 6, 7, 8])))
        return stem + rng.choice(["", "5mgtablets", "5mgtablets", "5mgtablts"])

    sources, targets = ({generate_name() for _ in range(220)} for _ in range(2))
    input_dfs = [
        spark.createDataFrame(zip([*names, "", None]), ["name"])
        for names in (sources, targets)
    ]
    result_df = edit_distance_join(*input_dfs, edits, pairs_per_name)
    distances = ((a, b, compute_edit_distance(a, b)) for a in sources for b in targets)
    assert to_sorted_rows(result_df) == sorted(
        row for row in distances if row[2] <= edits
    )


def test_approx_folder_codes_are_within_tolerance(spark, library):
    exact = run_sql(
        library,
        f"""SELECT array_to_string(parts[:depth], '/'), count(*), count(DISTINCT code)
            FROM (SELECT code, string_split(list_path, '/') AS parts,
                         unnest(range(1, len(parts))) AS depth
                  FROM list_rows WHERE {VISIBLE} AND code <> '') GROUP BY 1""",
    )
    estimates = to_sorted_rows(insights.approx_folder_codes(spark, library))
    for estimate, expected in zip(estimates, sorted(to_multiset(exact)), strict=True):
        assert estimate[:2] == expected[:2]
        assert abs(estimate[2] - expected[2]) <= max(2, 0.05 * expected[2])


def assert_frequency_estimates(
    estimates: list[tuple], exact_counts: dict[tuple, int]
) -> None:
    totals = Counter()
    for (library_name, _), count in exact_counts.items():
        totals[library_name] += count
    frequent_keys = {
        key for key, count in exact_counts.items() if count >= 0.001 * totals[key[0]]
    }
    assert frequent_keys and frequent_keys <= {row[:2] for row in estimates}
    for library_name, code, estimate, total in estimates:
        assert total == totals[library_name]
        assert (
            exact_counts[library_name, code]
            >= 0.0005 * total
            >= abs(estimate - exact_counts[library_name, code])
        )


def test_approx_frequent_codes_are_within_tolerance(spark, library):
    query = f"SELECT {LIBRARY}, code FROM list_rows WHERE {VISIBLE} AND code <> ''"
    rows = run_sql(library, query)
    assert_frequency_estimates(
        to_sorted_rows(insights.approx_frequent_codes(spark, library)),
        to_multiset(rows),
    )


def test_frequent_codes_are_within_tolerance_when_sketch_overflows(spark):
    codes_df = spark.range(400_000, numPartitions=4).selectExpr(
        "'l' AS library",
        "string(if(id % 3 > 0, -id, int(sqrt(id * 7919 % 400000)))) AS code",
    )
    assert_frequency_estimates(
        to_sorted_rows(usage.find_frequent_codes(codes_df, 0.001)),
        to_multiset(codes_df),
    )
