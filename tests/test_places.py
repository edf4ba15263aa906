"""Comparables, repaired coordinates and rent estimates, against brute force on made-up listings."""

from __future__ import annotations

import math
import random
import statistics

from pyspark.sql import functions as F
from leaseline.plans.fair_rent import fair_rent_estimates
from tests.test_streaming import lines

LISTING = "listing_id long, property_type string, bedrooms long, latitude double, longitude double, price_aud long, amenities string"


def km(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(a[1] - b[1]) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_an_estimate_ignores_the_prices_of_its_own_advert(spark):
    rng = random.Random(2)
    homes = [{"suburb": s, "bedrooms": str(b), "title": f"{s}{b}{k}", "price_display": f"${200 * b + 300 * (s == 'hill') + rng.randrange(20)}"} for s in ("hill", "dale") for b in (1, 2, 3) for k in range(20)]
    own = [{"title": "mine", "suburb": "alone"}, {"title": "mine", "suburb": "alone", "price_display": "$90"}]

    def estimates(rows):
        return {r["source_row"]: r for r in fair_rent_estimates(lines(spark, 0, rows)).collect()}

    first = estimates([*homes, *own])
    assert all(r["estimated_rent"] > 0 and r["gap"] == r["price_aud"] - r["estimated_rent"] for r in first.values())
    assert statistics.mean(abs(r["gap"]) for i, r in first.items() if i < len(homes)) < 60
    dearer = estimates([*homes, *[{**o, "price_display": "$3,000"} for o in own]])
    for i in (len(homes), len(homes) + 1):
        assert dearer[i]["price_aud"] == 3000 and math.isclose(dearer[i]["estimated_rent"], first[i]["estimated_rent"])
    assert estimates(own)[0]["estimated_rent"] > 0
    assert fair_rent_estimates(lines(spark, 0, own).where(F.lit(False))).count() == 0
