"""Case and economy jobs on randomly generated dirty tables equal the
reference statements: odd names, literal NULL text, empty cells, repeats,
second reports for a day, bad dates and countries in two regions."""

import datetime as dt
import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from regionlens.plans import jobs
from regionlens.plans.reference_sql import reference_sql
from tests.compare import duck, same_rows

# Made-up place names, including a quote, accents, spaces and a case variant.
COUNTRIES = ["Aland", "Borea", "Cote d'Ivoire", "São Kakaka", "Dune ", "DUNE", "Ostra Lenn",
             "Zhen-Lai", "İzmir Isles", "Mar de Oro"]
REGIONS = ["North Reach", "South", "Ámber Coast"]

JOBS = ["regional_scorecard", "region_population", "rollup_avg", "rollup_max",
        "rollup_avg_per_million", "rollup_max_per_million", "rank_avg", "rank_latest", "rank_max",
        "rank_sum", "period_change", "pair_years", "daily_scaled", "region_series",
        "region_series_per_million", "first_major_peak", "first_local_peak", "days_to_first_peak",
        "gdp_peak_correlation", "country_mean_gdp", "grouped_correlation", "distinct_observations",
        "region_countries", "share_rising", "unknown_countries", "ingest_daily_cases",
        "panel_with_population", "daily_normalized"]


def _number(rng, scale):
    pick = rng.random()
    if pick < 0.04:
        return "NULL"
    if pick < 0.07:
        return None
    if pick < 0.09:
        return ""
    if pick < 0.11:
        return f"{rng.randint(0, scale)}.0"
    if pick < 0.13:
        return "n/a"
    return str(rng.randint(-2, scale)) if rng.random() < 0.7 else f"{rng.uniform(0, scale):.3f}"


def _tables(seed: int) -> str:
    rng = random.Random(seed)
    folder = tempfile.mkdtemp(prefix=f"random-tables-{seed}-")
    cases = []
    for country in COUNTRIES:
        start = dt.date(2020, 1, 1) + dt.timedelta(days=rng.randint(0, 30))
        total = 0
        for k in range(rng.randint(0, 60)):
            day = start + dt.timedelta(days=k)
            new = rng.randint(0, 400) if rng.random() < 0.9 else 0
            total += new
            text = day.isoformat()
            roll = rng.random()
            if roll < 0.03:
                text = rng.choice(["null", "NULL", None, "2020-02-30", day.strftime("%d/%m/%Y")])
            row = [country, text, str(total), _number(rng, 900), str(new), _number(rng, 40)]
            cases.append(row)
            if rng.random() < 0.05:
                cases.append(list(row))
            if rng.random() < 0.04:
                cases.append([country, text, str(total + 3), _number(rng, 900), str(new + 1), _number(rng, 40)])
    rng.shuffle(cases)
    cols = list(zip(*cases)) if cases else [[]] * 6
    pq.write_table(pa.table({
        "country": pa.array(cols[0], pa.string()), "iso_code": pa.array([None] * len(cases), pa.string()),
        "date": pa.array(cols[1], pa.string()), "total_cases": pa.array(cols[2], pa.string()),
        "new_cases": pa.array(cols[4], pa.string()),
        "total_cases_per_million": pa.array(cols[3], pa.string()),
        "new_cases_per_million": pa.array(cols[5], pa.string())}),
        os.path.join(folder, "daily_cases.parquet"))
    econ = []
    for country in COUNTRIES[:-1]:
        for year in range(2017, 2022):
            if rng.random() < 0.85:
                econ.append([country, str(year), _number(rng, 900), _number(rng, 30000)])
                if rng.random() < 0.05:
                    econ.append(list(econ[-1]))
    econ.append(["Aland", "20x0", "5", "5"])
    cols = list(zip(*econ))
    pq.write_table(pa.table({"name": pa.array(cols[0], pa.string()), "year": pa.array(cols[1], pa.string()),
                             "gdp_currentprices": pa.array(cols[2], pa.string()),
                             "gdp_percap_currentprices": pa.array(cols[3], pa.string())}),
                   os.path.join(folder, "gdp_years.parquet"))
    members = {r: [] for r in REGIONS}
    for country in COUNTRIES[:-2]:
        members[rng.choice(REGIONS)].append(country)
    members[REGIONS[0]].append("Borea")  # also listed under a second region
    records = [(r, members[r]) for r in REGIONS] + [(REGIONS[1], [None, ""]), ("Empty", [])]
    pq.write_table(pa.table({"name": [r for r, _ in records], "countries": [c for _, c in records]}),
                   os.path.join(folder, "region_dict.parquet"))
    # Unknown-country report also reads posts; a few made-up posts suffice.
    posts = pa.table({
        "id": pa.array([1, 2, 2], pa.int64()),
        "created_at": pa.array([dt.datetime(2020, 3, 1, tzinfo=dt.timezone.utc)] * 3,
                               pa.timestamp("us", tz="UTC")),
        "place": pa.array([{"country": "Atlantis"}, None, {"country": "Aland"}],
                          pa.struct([("country", pa.string())])),
        "entities": pa.array([None] * 3, pa.struct([("hashtags", pa.list_(pa.struct([("text", pa.string())])))])),
    })
    pq.write_table(posts, os.path.join(folder, "posts.parquet"))
    return folder


@pytest.mark.parametrize("seed", [3, 17])
def test_random_tables_match_reference(spark, seed):
    folder = _tables(seed)
    con = duck(folder)
    for name in JOBS:
        got = getattr(jobs, name)(spark, folder).collect()
        expected = con.execute(reference_sql(name)).fetchall()
        problem = same_rows(got, expected)
        assert problem is None, f"{name}: {problem}"
