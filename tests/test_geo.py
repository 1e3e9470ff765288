import random

import pytest

from tests.support import (
    make_df,
    collect_as_dict,
    get_physical_plan,
    ranges,
    collect_sorted_rows,
)
from tillwatch.errors import InputError
from tillwatch.operators.geo import CountryLookup, audit_ranges, geolocate
from tillwatch.sources.schemas import IP_RANGES


def make_overlapping_ranges():
    rng = random.Random(4)
    ip_ranges = [
        (-(2**63), -5, "Below"),
        (2**33, 2**63 - 1, "Above"),
        (2**40, 2**41, "Nested"),
    ]
    for _ in range(300):
        lower = rng.choice(
            [rng.randrange(2**32), rng.randrange(40) << 20, rng.randrange(9000)]
        )
        length = rng.choice([-3, 0, 100, 5000, 2**22, 2**27])
        ip_ranges.append(
            (lower, lower + length, rng.choice(["A", "B", "Île", "z", None]))
        )
    return ip_ranges + ip_ranges[:20]


def brute_force_country(address, ip_ranges):
    candidates = [row for row in ip_ranges if address is not None and row[0] <= address]
    _, upper, country = max(
        candidates, key=lambda row: (*row[:2], row[2] or ""), default=(0, 0, None)
    )
    return country if country and address <= upper else "Unknown"


@pytest.mark.parametrize("max_broadcast", [0, 10_000])
def test_lookup_matches_brute_force(spark, max_broadcast):
    ip_ranges = make_overlapping_ranges()
    boundary_values = {
        bound + offset
        for row in ip_ranges
        for bound in row[:2]
        for offset in (-1, 0, 1)
    }
    addresses = [
        None,
        *(value for value in boundary_values if -(2**63) <= value < 2**63),
    ]
    lookup = CountryLookup.build(make_df(spark, IP_RANGES, *ip_ranges), max_broadcast)
    located_rows = lookup.locate(
        make_df(spark, "ip_address bigint", *[(a,) for a in addresses])
    ).collect()
    assert lookup.is_small == (max_broadcast > 0)
    assert len(located_rows) == len(addresses)
    assert dict(located_rows) == {
        a: brute_force_country(a, ip_ranges) for a in addresses
    }


def test_geolocate_accepts_string_addresses(spark):
    df = make_df(spark, "ip_address string", ("0.0.0.19",), ("20.9",), ("withheld",))
    countries = collect_as_dict(geolocate(df, ranges(spark)), "ip_address", "country")
    assert countries == {"0.0.0.19": "Aland", "20.9": "Borland", "withheld": "Unknown"}


def test_geolocate_returns_unknown_for_empty_range_table(spark):
    located_df = geolocate(
        make_df(spark, "ip_address double", (1.0,)), make_df(spark, IP_RANGES)
    )
    assert located_df.collect() == [(1.0, "Unknown")]


def test_geolocate_rejects_existing_country_column(spark):
    with pytest.raises(InputError, match="already has a country"):
        geolocate(make_df(spark, "ip_address double, Country string"), ranges(spark))


def test_geolocate_uses_broadcast_hash_join_without_shuffling_purchases(medium):
    plan = get_physical_plan(
        geolocate(medium.table("shop_transactions"), medium.table("ip_ranges"))
    )
    purchases_plan = plan[: plan.index("BroadcastExchange")]
    assert "BroadcastHashJoin" in purchases_plan
    assert "Exchange" not in purchases_plan


def test_audit_reports_status_of_each_range(spark):
    wide_ranges = [(0, 2**30, country) for country in ("A", None, None)]
    ip_ranges = [*wide_ranges, (2**25, 5, "B"), (2**26, 2**26, "C")]
    assert collect_sorted_rows(audit_ranges(make_df(spark, IP_RANGES, *ip_ranges))) == [
        (0, 2**30, None, 2, "shadowed", None),
        (0, 2**30, "A", 1, "cut", 2**25 - 1),
        (2**25, 5, "B", 1, "inverted", None),
        (2**26, 2**26, "C", 1, "ok", 2**26),
    ]
