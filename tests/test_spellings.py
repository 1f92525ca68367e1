"""Tests that fuzzy grouping of service names matches a brute-force pairwise comparison."""

import unicodedata
from itertools import combinations

import pytest

from logtally.operators.spellings import map_canonical_service_names
from logtally.queries.audits import service_name_variants
from logtally.schema import SERVICE
from logtally.sources.datasets import raw_logs
from tests.builders import index_by, make_request, table
from tests.compare import connected_components


def one_edit_apart(left, right):
    normalized_names = (
        unicodedata.normalize("NFC", name.strip(" ").lower()) for name in (left, right)
    )
    shorter, longer = sorted(normalized_names, key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) <= 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def assert_matches_brute_force(mapping_df, logs_df):
    costs_by_service = logs_df.toPandas().groupby(SERVICE).estimated_cost_usd
    request_counts = costs_by_service.size()
    total_costs = costs_by_service.sum()
    edges = [
        pair for pair in combinations(request_counts.index, 2) if one_edit_apart(*pair)
    ]
    components = connected_components(request_counts.index, edges)
    actual = index_by(mapping_df, SERVICE)
    assert actual.keys() == components.keys()
    for name, component in components.items():
        canonical_name = min(
            component, key=lambda variant: (-request_counts[variant], variant.encode())
        )
        expected_cost = pytest.approx(total_costs[list(component)].sum())
        assert actual[name][1:] == (
            request_counts[name],
            canonical_name,
            len(component),
            expected_cost,
        )


def test_edge_case_name_variants_match_brute_force(spark):
    names = [
        "cart",
        "cart",
        " CART ",
        "card",
        "cards",
        "wards",
        "crat",
        "",
        "x",
        "🙂",
        None,
    ]
    names += [
        "café-bar",
        "café-baz",
        "ab🙂cdef",
        "abcdef",
        "abdcef",
        "z" * 400,
        "z" * 401,
    ]
    logs_df = table(
        spark,
        [make_request(0, name, cost=None if name == "crat" else 1.0) for name in names],
    )
    assert_matches_brute_force(map_canonical_service_names(logs_df), logs_df)


def test_raw_log_name_variants_match_brute_force(spark, data_dir):
    assert_matches_brute_force(
        service_name_variants(spark, data_dir), raw_logs(spark, data_dir)
    )
