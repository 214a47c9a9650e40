"""Held-out quality of the learned estimates, and linking on small hand-made rows."""

from __future__ import annotations

import math
import statistics
from collections import Counter, defaultdict

import pytest

from touchline import jobs
from touchline.plans.linking import fuzzy_team_matching
from touchline.plans.schema import STAGING_DDL


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "sf0.1"])
def test_outcome_model_is_no_worse_than_label_frequencies(spark, data_root, tables):
    tables_dir = str(data_root / tables)
    model = jobs.model_from_tables(spark, tables_dir)
    years = {r["edition_id"]: r["year"] for r in model.editions.collect()}
    matches = model.matches.collect()
    latest = max(years[m["edition_id"]] for m in matches)

    def label(m):
        if m["home_goals"] > m["away_goals"]:
            return "home"
        return "draw" if m["home_goals"] == m["away_goals"] else "away"

    train = Counter(label(m) for m in matches if years[m["edition_id"]] < latest)
    total = sum(train.values())
    prior = {k: train[k] / total for k in ("home", "draw", "away")}
    truth = {m["match_id"]: label(m) for m in matches if years[m["edition_id"]] == latest}
    got = jobs.outcome_model(spark, tables_dir).collect()
    assert {r["match_id"] for r in got} == set(truth)
    loss = baseline = 0.0
    for r in got:
        p = {"home": r["p_home"], "draw": r["p_draw"], "away": r["p_away"]}
        assert all(0.0 <= v <= 1.0 for v in p.values())
        assert abs(sum(p.values()) - 1.0) < 1e-9
        assert r["predicted"] == max(p, key=p.get)
        loss -= math.log(max(p[truth[r["match_id"]]], 1e-15))
        baseline -= math.log(prior[truth[r["match_id"]]])
    assert loss / len(got) <= baseline / len(got) + 1e-12


def test_attendance_imputation_beats_edition_median(spark, tables_medium):
    model = jobs.model_from_tables(spark, tables_medium)
    matches = model.matches.collect()
    known = {m["match_id"]: m for m in matches if m["attendance"] is not None}
    held = {i for i in known if i % 10 == 0}
    train = defaultdict(list)
    for i, m in known.items():
        if i not in held:
            train[m["edition_id"]].append(m["attendance"])
    got = {r["match_id"]: r for r in jobs.attendance_imputation(spark, tables_medium).collect()}
    expected_ids = {m["match_id"] for m in matches if m["attendance"] is None} | held
    assert set(got) == expected_ids
    assert all(r["estimate"] > 0 for r in got.values())
    assert all(r["held_out"] == (i in held) for i, r in got.items())
    model_error = sum(abs(got[i]["estimate"] - known[i]["attendance"]) for i in held) / len(held)
    median_error = sum(
        abs(statistics.median(train[known[i]["edition_id"]]) - known[i]["attendance"]) for i in held
    ) / len(held)
    assert model_error <= median_error


def _staging(spark, rows):
    # Made-up staging rows for the test: only the team columns matter here.
    full = []
    for order, (home, home_initials, away, away_initials) in enumerate(rows, start=1):
        values = {c.split(" ")[0]: None for c in STAGING_DDL.split(", ")}
        values.update(
            source_order=order,
            home_team_name=home,
            home_team_initials=home_initials,
            away_team_name=away,
            away_team_initials=away_initials,
        )
        full.append(values)
    return spark.createDataFrame(full, STAGING_DDL)


def test_fuzzy_matching_links_spelling_variants_without_all_pairs(spark):
    register = spark.createDataFrame(
        [(1, "Argentina", "ARG"), (2, "Côte d'Ivoire", "CIV"), (3, "Korea Republic", "KOR")],
        "team_id bigint, team string, initials string",
    )
    raw = _staging(
        spark,
        [
            ("Argentina", "ARG", "Argentnia", "ARG"),
            ("COTE D'IVOIRE", "CIV", "Korea Republik", "KOR"),
            ("South Korea", "KOR", "Nowhere United", "NWU"),
        ],
    )
    links = {r["staging_team"]: r for r in fuzzy_team_matching(register, raw).collect()}
    assert (links["Argentina"]["team_id"], links["Argentina"]["method"]) == (1, "exact")
    assert (links["COTE D'IVOIRE"]["team_id"], links["COTE D'IVOIRE"]["method"]) == (2, "normalized")
    assert links["Argentnia"]["team_id"] == 1
    assert links["Korea Republik"]["team_id"] == 3
    assert set(links) == {"Argentina", "COTE D'IVOIRE", "Argentnia", "Korea Republik"}


def test_fuzzy_matching_leaves_look_alikes_alone(spark):
    """Team names made up for this test: misspellings that must link, and other teams that must not."""
    register = spark.createDataFrame(
        [(1, "Marbellen", "MBL"), (2, "Ñodorra", "NOD"), (3, "Westerholt", "WES"), (4, "Norland", "NOR")],
        "team_id bigint, team string, initials string",
    )
    misspelt = {"Marbelen": 1, "Westerhollt": 3, "Norlannd": 4}
    others = ["Marber Lerellen", "Anri Kasika", "Osterholt", "Nordmark"]
    raw = _staging(
        spark,
        [
            ("Marbelen", "MBL", "Marber Lerellen", "MLE"),
            ("Westerhollt", "WES", "Anri Kasika", "NOD"),
            ("Norlannd", "NOR", "Osterholt", "OST"),
            ("Nordmark", "NMK", "Nordmark", "NMK"),
        ],
    )
    links = {r["staging_team"]: r["team_id"] for r in fuzzy_team_matching(register, raw).collect()}
    assert links == misspelt
    assert not set(links) & set(others)
