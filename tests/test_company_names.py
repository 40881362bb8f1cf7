"""Test edit-distance clustering of company names against brute-force pairwise comparison."""

import random
from collections import Counter, defaultdict

import pytest

from crewledger.operators.components import connected_components
from crewledger.plans.layoffs.names import company_name_clusters, respell_companies
from crewledger.sources.tables import LAYOFFS
from tests.support import write_input_file, make_df, sort_rows, collect_sorted_rows


def is_one_edit_apart(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    if a == b or len(longer) - len(shorter) > 1:
        return False
    mismatch_pos = next(
        (i for i, char in enumerate(shorter) if char != longer[i]), len(shorter)
    )
    return shorter[mismatch_pos + (len(a) == len(b)) :] == longer[mismatch_pos + 1 :]


def cluster_brute_force(companies: list) -> list[tuple]:
    report_counts = Counter(
        name for c in companies if c and (name := c.strip(" ").lower())
    )
    rows, unvisited = [], set(report_counts)
    while unvisited:
        cluster = [unvisited.pop()]
        for name in cluster:
            neighbors = {other for other in unvisited if is_one_edit_apart(name, other)}
            unvisited -= neighbors
            cluster.extend(neighbors)
        canonical_name = min(
            cluster, key=lambda name: (-report_counts[name], name.encode())
        )
        rows += [
            (name, report_counts[name], canonical_name, len(cluster))
            for name in cluster
        ]
    return sort_rows(rows)


def assert_clusters_match(spark, input_dir):
    companies = [
        row.company
        for row in LAYOFFS.read(spark, input_dir).select("company").collect()
    ]
    assert collect_sorted_rows(
        company_name_clusters(spark, input_dir)
    ) == cluster_brute_force(companies)


def test_sample_clusters_match_brute_force(spark, small_sample):
    assert_clusters_match(spark, small_sample)


def test_assigns_canonical_cluster_name_to_every_report(spark, awkward_tables):
    reports = collect_sorted_rows(LAYOFFS.read(spark, awkward_tables))
    clusters = cluster_brute_force([report[0] for report in reports])
    canonical_names = {name: canonical_name for name, _, canonical_name, _ in clusters}
    expected = [
        (*report, canonical_names.get((report[0] or "").strip(" ").lower()))
        for report in reports
    ]
    assert collect_sorted_rows(respell_companies(spark, awkward_tables)) == sort_rows(
        expected
    )


def test_clusters_short_names_from_small_alphabet(any_size, inbox):
    rng = random.Random(3)
    names = ["".join(rng.choices("abé🚀", k=rng.randint(4, 7))) for _ in range(250)]
    names += [None, "", "  ", "x", "Y", " y ", "qrst", "qsrt"]
    assert_clusters_match(
        any_size, write_input_file(inbox, LAYOFFS, [{"company": n} for n in names])
    )


def test_clusters_long_names_with_edit_at_any_position(spark, inbox):
    # Pair each synthetic long name with a copy that has one edit or a transposition (two edits).
    rng = random.Random(4)
    names = []
    for length in (63, 64, 65, 128, 129, 9_000):
        for pos in {0, 62, 63, 64, 65, 127, 128, length - 1, length}:
            for edit in (
                ("insert", "delete", "replace", "swap") if pos <= length else ()
            ):
                name = "".join(rng.choices("abcdefgé🚀", k=length))
                replacements = {
                    "insert": "x" + name[pos : pos + 2],
                    "delete": name[pos + 1 : pos + 2],
                    "replace": "x" + name[pos + 1 : pos + 2],
                    "swap": name[pos : pos + 2][::-1],
                }
                names += [name, name[:pos] + replacements[edit] + name[pos + 2 :]]
    assert_clusters_match(
        spark, write_input_file(inbox, LAYOFFS, [{"company": n} for n in names])
    )


@pytest.mark.parametrize("chain_length", [2, 1_000])
def test_connected_components_of_chain_and_star_graphs(spark, chain_length):
    chain = list(range(chain_length))
    star = list(range(5_000, 5_500))
    edges = [
        *zip(chain, chain[1:]),
        *[(leaf, star[0]) for leaf in star[1:]],
        (9_000, 9_000),
    ]
    components = defaultdict(list)
    edges_df = make_df(spark, edges, node="int", other="int")
    for node, component in collect_sorted_rows(connected_components(edges_df)):
        components[component].append(node)
    assert sorted(components.values()) == [chain, star, [9_000]]
