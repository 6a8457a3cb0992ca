"""A small hand-checked panel: each row exercises one rule of the roll-ups."""

import pytest

from regionlens.operators import prepare, rollups

# Made-up countries and figures; 'NULL' and 'null' are literal text.
CASES = [
    ("2020-01-01", "Aland", "NULL", "NULL", "NULL", "NULL"),
    ("2020-01-02", "Aland", "9", "4.5", "9", "4.5"),
    ("2020-01-03", "Aland", "100", "50", "91", "45.5"),
    ("2020-01-02", "Borea", "4", "0.4", "4", "0.4"),
    ("2020-01-03", "Borea", "20", "2", "16", "1.6"),
    ("null", "Borea", "999", "99.9", "999", "99.9"),
    ("2020-01-02", "Cote d'Ivoire", "10", "2", "10", "2"),
    ("2020-01-03", "Cote d'Ivoire", "30", "6", "20", "4"),
    ("2020-01-03", "Dune", "7", "7", "7", "7"),
    ("2020-01-03", "Atlantis", "5", "5", "5", "5"),
]
ECONOMY = [
    ("Aland", "2019", "100", "50"), ("Aland", "2020", "80", "40"),
    ("Borea", "2019", "200", "20"), ("Borea", "2020", "220", "22"),
    ("Cote d'Ivoire", "2019", "50", "10"), ("Cote d'Ivoire", "2020", "40", "8"),
    ("Cote d'Ivoire", "2021", "NULL", "NULL"),
]
REGIONS = [("North", ["Aland", "Borea"]), ("South", ["Cote d'Ivoire", "Dune"])]

EXPECTED = {
    "region_population": {"North": 12, "South": 5},
    "avg_new_cases": {"North": 60, "South": 15},
    "avg_new_case_rates_summed": {"North": 27.5, "South": 3},
    "avg_new_cases_per_million": {"North": 5, "South": 3},
    "total_cases": {"North": 120, "South": 30},
    "total_case_rates_summed": {"North": 52, "South": 6},
    "total_cases_per_million": {"North": 10, "South": 6},
}


@pytest.fixture(scope="module")
def prepared(spark):
    raw = spark.createDataFrame(CASES, "date string, country string, total_cases string, "
                                "total_cases_per_million string, new_cases string, "
                                "new_cases_per_million string")
    econ = spark.createDataFrame(ECONOMY, "name string, year string, gdp_currentprices string, "
                                 "gdp_percap_currentprices string")
    dim = prepare.region_dimension(spark.createDataFrame(REGIONS, "name string, countries array<string>"))
    cases_r = prepare.attach_region(prepare.typed_cases(raw), dim)
    economy_r = prepare.attach_region(prepare.typed_economy(econ), dim)
    return cases_r, economy_r


def _by_region(df):
    return {r[0]: r[1] for r in df.collect()}


def test_row_counts(prepared):
    cases_r, economy_r = prepared
    assert cases_r.count() == 8
    assert prepare.case_economy_panel(cases_r, economy_r).count() == 16


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_case_reports(prepared, name):
    measures = rollups.regional_measures(*prepared)
    got = _by_region(rollups.case_report(measures, name))
    assert got == pytest.approx(EXPECTED[name])


def test_gdp_changes_weight_countries_by_case_rows(prepared):
    measures = rollups.regional_measures(*prepared)
    assert _by_region(rollups.gdp_change(measures, "current_prices_gdp")) == pytest.approx(
        {"North": -2.941176, "South": -25}, rel=1e-6)
    assert _by_region(rollups.gdp_change(measures, "gdp_per_capita")) == pytest.approx(
        {"North": -15.853659, "South": -25}, rel=1e-6)


def test_unweighted_change_over_base_year(prepared):
    _, economy_r = prepared
    assert _by_region(rollups.period_change(economy_r)) == pytest.approx({"North": 0, "South": -20})


def test_scorecard_stacks_the_same_values(prepared):
    measures = rollups.regional_measures(*prepared)
    stacked = {(r.report, r.region): r.value for r in rollups.scorecard(measures).collect()}
    assert len(stacked) == 16
    assert stacked[("total_cases", "North")] == 120
    assert stacked[("gdp_change", "South")] == pytest.approx(-25)
