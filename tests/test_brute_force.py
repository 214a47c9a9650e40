"""Jobs without a SQL statement, checked against plain-Python versions on the sf0.01 tables."""

from __future__ import annotations

import csv
import io
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq

from conftest import normalise, spark_rows
from touchline import jobs
from touchline.plans.schema import CSV_HEADERS, RAW_TEXT_COLUMNS


def _model_rows(spark, tables_dir):
    model = jobs.model_from_tables(spark, tables_dir)
    teams = {r["team_id"]: r["team"] for r in model.teams.collect()}
    years = {r["edition_id"]: r["year"] for r in model.editions.collect()}
    matches = model.matches.collect()
    return teams, years, matches


def test_team_components_match_union_find(spark, tables_medium):
    teams, _, matches = _model_rows(spark, tables_medium)
    parent = {t: t for t in teams}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for m in matches:
        a, b = find(m["home_team_id"]), find(m["away_team_id"])
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for t in teams:
        members[find(t)].append(teams[t])
    want = []
    for names in members.values():
        first = min(names)
        want += [(n, first, len(names)) for n in names]
    got = spark_rows(jobs.team_components(spark, tables_medium))
    assert normalise(got) == normalise(want)


def _dense_link_scores(games):
    """Power iteration on a dense loser -> winner matrix; returns {team_id: score}."""
    nodes = sorted({m["home_team_id"] for m in games} | {m["away_team_id"] for m in games})
    index = {t: i for i, t in enumerate(nodes)}
    n = len(nodes)
    weights = np.zeros((n, n))
    for m in games:
        if m["home_goals"] == m["away_goals"]:
            continue
        home_won = m["home_goals"] > m["away_goals"]
        loser, winner = (m["away_team_id"], m["home_team_id"]) if home_won else (m["home_team_id"], m["away_team_id"])
        weights[index[loser], index[winner]] += 1
    out = weights.sum(axis=1)
    s = np.full(n, 1.0 / n)
    for _ in range(2000):
        passed = np.zeros(n)
        has_out = out > 0
        passed += (s[has_out, None] * weights[has_out] / out[has_out, None]).sum(axis=0)
        new = 0.15 / n + 0.85 * (passed + s[~has_out].sum() / n)
        if np.abs(new - s).sum() < 1e-15:
            s = new
            break
        s = new
    return {t: s[index[t]] for t in nodes}


def test_team_strength_rank_matches_dense_power_iteration(spark, tables_medium):
    teams, _, matches = _model_rows(spark, tables_medium)
    games = [m for m in matches if m["home_team_id"] != m["away_team_id"]]
    want = {teams[t]: score for t, score in _dense_link_scores(games).items()}
    got = {r["team"]: r["score"] for r in jobs.team_strength_rank(spark, tables_medium).collect()}
    assert set(got) == set(want)
    assert max(abs(got[t] - want[t]) for t in want) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_team_strength_by_edition_matches_one_graph_per_edition(spark, tables_small):
    teams, years, matches = _model_rows(spark, tables_small)
    per_edition = defaultdict(list)
    for m in matches:
        if m["home_team_id"] != m["away_team_id"]:
            per_edition[m["edition_id"]].append(m)
    want = {}
    for edition_id, games in per_edition.items():
        scores = _dense_link_scores(games)
        for t, score in scores.items():
            want[(years[edition_id], teams[t])] = (score, len(scores))
    got = jobs.team_strength_by_edition(spark, tables_small).collect()
    assert len(got) == len(want)
    for r in got:
        score, size = want[(r["year"], r["team"])]
        assert abs(r["score"] - score) < 1e-9
        assert r["edition_teams"] == size
        assert abs(r["relative_score"] - score * size) < 1e-6


def test_referee_home_bias_matches_plain_counts(spark, tables_medium):
    model = jobs.model_from_tables(spark, tables_medium)
    officials = {r["official_id"]: r["official"] for r in model.officials.collect()}
    _, _, matches = _model_rows(spark, tables_medium)
    edition_games, edition_home = defaultdict(int), defaultdict(int)
    per_ref = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for m in matches:
        home_won = m["home_goals"] > m["away_goals"]
        edition_games[m["edition_id"]] += 1
        edition_home[m["edition_id"]] += home_won
        if m["referee_id"] is not None:
            cell = per_ref[m["referee_id"]][m["edition_id"]]
            cell[0] += 1
            cell[1] += home_won
    want = {}
    for ref, by_edition in per_ref.items():
        games = sum(c[0] for c in by_edition.values())
        home = sum(c[1] for c in by_edition.values())
        expected = sum(c[0] * edition_home[e] / edition_games[e] for e, c in by_edition.items())
        want[officials[ref]] = (games, len(by_edition), home, expected)
    got = jobs.referee_home_bias(spark, tables_medium).collect()
    assert {r["referee"] for r in got} == set(want)
    for r in got:
        games, editions, home, expected = want[r["referee"]]
        assert (r["matches"], r["editions"], r["home_wins"]) == (games, editions, home)
        assert abs(r["excess_home_wins"] - (home - expected)) <= 0.005 + 1e-9
        assert abs(r["expected_home_win_pct"] - 100 * expected / games) <= 0.05 + 1e-9


def test_longest_unbeaten_runs_match_sequential_scan(spark, tables_medium):
    sides = jobs.match_sides(spark, tables_medium).select("team", "year", "match_id", "lost").collect()
    per_team = defaultdict(list)
    for r in sides:
        per_team[r["team"]].append((r["year"], r["match_id"], r["lost"]))
    want = []
    for team, rows in per_team.items():
        rows.sort()
        best, best_start, best_end = 0, None, None
        length, start = 0, None
        for _, match_id, lost in rows:
            if lost:
                length = 0
                continue
            if length == 0:
                start = match_id
            length += 1
            if length > best:
                best, best_start, best_end = length, start, match_id
        want.append((team, best, best_start, best_end))
    got = spark_rows(jobs.longest_unbeaten_runs(spark, tables_medium))
    assert normalise(got) == normalise(want)


def _parse_line(text: str) -> list[str | None]:
    """Split one CSV line: empty unquoted fields are NULL, quoted ones keep their text."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while j < n:
                if text[j] == '"' and j + 1 < n and text[j + 1] == '"':
                    buf.append('"')
                    j += 2
                elif text[j] == '"':
                    break
                else:
                    buf.append(text[j])
                    j += 1
            fields.append("".join(buf))
            i = j + 1
            while i < n and text[i] != ",":
                i += 1
        else:
            j = text.find(",", i)
            j = n if j < 0 else j
            fields.append(text[i:j] or None)
            i = j
        if i >= n:
            break
        i += 1
        if i == n:
            fields.append(None)
            break
    return fields


def _delivery_lines(tables_dir):
    table = pq.read_table(f"{tables_dir}/match_csv_lines.parquet").to_pylist()
    files = defaultdict(list)
    for r in table:
        files[r["file_name"]].append((r["line_no"], r["line"]))
    return files


def test_ingest_csv_deliveries_matches_python_parser(spark, tables_medium):
    want = []
    for name, lines in _delivery_lines(tables_medium).items():
        lines.sort()
        header = _parse_line(lines[0][1].removesuffix("\r"))
        for line_no, line in lines[1:]:
            text = line.removesuffix("\r")
            if text == "":
                continue
            fields = _parse_line(text)
            if len(fields) != len(header):
                continue
            by_name = dict(zip(header, fields))
            want.append((name, line_no, *[by_name.get(h) for h in CSV_HEADERS]))
    got = spark_rows(jobs.ingest_csv_deliveries(spark, tables_medium))
    assert normalise(got) == normalise(want)


def test_python_parser_agrees_with_csv_module_on_quoted_fields():
    line = 'a,"b,c","x""y",,""'
    assert _parse_line(line) == ["a", "b,c", 'x"y', None, ""]
    assert next(csv.reader(io.StringIO(line))) == ["a", "b,c", 'x"y', "", ""]


def test_delivery_file_summary_matches_python(spark, tables_medium):
    want = []
    for name, lines in _delivery_lines(tables_medium).items():
        lines.sort()
        header = _parse_line(lines[0][1].removesuffix("\r"))
        seen, records, blank, malformed, repeated = set(), 0, 0, 0, 0
        seen.add(lines[0][1].removesuffix("\r"))
        for _, line in lines[1:]:
            text = line.removesuffix("\r")
            if text == "":
                blank += 1
            elif len(_parse_line(text)) == len(header):
                records += 1
                repeated += text in seen
            else:
                malformed += 1
            seen.add(text)
        crlf = any(line.endswith("\r") for _, line in lines)
        want.append((name, len(lines), records, blank, malformed, repeated, header == CSV_HEADERS, crlf))
    got = spark_rows(jobs.delivery_file_summary(spark, tables_medium))
    assert normalise(got) == normalise(want)


def _trim(v):
    return None if v is None else v.strip(" ")


def test_merge_team_register_matches_python(spark, tables_medium):
    register = pq.read_table(f"{tables_medium}/team_register.parquet").to_pylist()
    staging = pq.read_table(f"{tables_medium}/match_rows.parquet").to_pylist()
    known = {r["team"] for r in register}
    first = {}
    for r in sorted(staging, key=lambda r: r["source_order"]):
        for name_col, init_col in (("home_team_name", "home_team_initials"), ("away_team_name", "away_team_initials")):
            name = _trim(r[name_col])
            if name and name not in known and name not in first:
                first[name] = _trim(r[init_col])
    start = max(r["team_id"] for r in register)
    want = [(r["team_id"], r["team"], r["initials"]) for r in register]
    want += [(start + i + 1, name, first[name]) for i, name in enumerate(sorted(first))]
    got = spark_rows(jobs.merge_team_register(spark, tables_medium))
    assert normalise(got) == normalise(want)


def test_merge_official_register_labels_every_change(spark, tables_medium):
    got = jobs.merge_official_register(spark, tables_medium).collect()
    register = {r["official"]: r for r in pq.read_table(f"{tables_medium}/official_register.parquet").to_pylist()}
    staged = {r["official"]: r["country"] for r in jobs.build_officials(spark, tables_medium).collect()}
    start = max(r["official_id"] for r in register.values())
    new_names = sorted(set(staged) - set(register))
    for r in got:
        if r["official"] in register:
            old = register[r["official"]]
            assert r["official_id"] == old["official_id"]
            s = staged.get(r["official"])
            if s is not None and s != old["country"]:
                assert (r["country"], r["change"]) == (s, "updated")
            else:
                assert (r["country"], r["change"]) == (old["country"], "unchanged")
        else:
            assert r["change"] == "inserted"
            assert r["official_id"] == start + 1 + new_names.index(r["official"])
            assert r["country"] == staged[r["official"]]
    assert len(got) == len(register) + len(new_names)


def test_incremental_load_is_append_only_and_repeatable(spark, tables_medium):
    from touchline.plans.incremental import append_delivery, copy_model, staging_after
    from touchline.sources import deliveries
    from touchline.sources.tables import new_run_folder, read_model

    model = jobs.model_from_tables(spark, tables_medium)
    folder = new_run_folder(spark, "incremental-test")
    copy_model(model, folder)
    before = {name: sorted(map(tuple, t.collect())) for name, t in model.tables().items()}
    classified = deliveries.classify_lines(spark.read.parquet(f"{tables_medium}/match_csv_lines.parquet"))
    last = spark.read.parquet(f"{tables_medium}/match_rows.parquet").agg({"source_order": "max"}).first()[0]
    incoming = staging_after(last, deliveries.records_by_header(classified))
    first = {r["table_name"]: r for r in append_delivery(spark, folder, incoming).collect()}
    assert first["matches"]["rows_added"] > 0
    after = read_model(spark, folder)
    for name, rows in before.items():
        now = set(map(tuple, after.tables()[name].collect()))
        assert set(rows) <= now
        assert len(now) == first[name]["rows_before"] + first[name]["rows_added"]
    again = {r["table_name"]: r["rows_added"] for r in append_delivery(spark, folder, incoming).collect()}
    assert set(again.values()) == {0}


def test_team_name_variants_match_python(spark, tables_medium):
    from touchline.plans.staging_reports import name_normal_form

    staging = pq.read_table(f"{tables_medium}/match_rows.parquet").to_pylist()
    cells = defaultdict(int)
    for r in staging:
        for col in ("home_team_name", "away_team_name"):
            if r[col] is not None:
                cells[r[col].strip(" ")] += 1
    forms = defaultdict(list)
    for variant in cells:
        form = name_normal_form(variant)
        if form:
            forms[form].append(variant)
    want = [(f, v, cells[v]) for f, vs in forms.items() if len(vs) > 1 for v in vs]
    got = spark_rows(jobs.team_name_variants(spark, tables_medium))
    assert normalise(got) == normalise(want)


def test_approximate_reports_stay_within_their_bounds(spark, tables_medium):
    model = jobs.model_from_tables(spark, tables_medium)
    years = {r["edition_id"]: r["year"] for r in model.editions.collect()}
    per_year = defaultdict(set)
    attendance = defaultdict(list)
    counts = defaultdict(int)
    for m in model.matches.collect():
        y = years[m["edition_id"]]
        per_year[y] |= {m["home_team_id"], m["away_team_id"]}
        counts[y] += 1
        if m["attendance"] is not None:
            attendance[y].append(m["attendance"])
    for r in jobs.approx_teams_per_edition(spark, tables_medium).collect():
        exact = len(per_year[r["year"]])
        assert r["matches"] == counts[r["year"]]
        assert r["teams"] >= 1 and abs(r["teams"] - exact) <= 0.05 * exact
    for r in jobs.attendance_quantiles(spark, tables_medium).collect():
        values = sorted(attendance[r["year"]])
        n = len(values)
        assert r["matches"] == n
        for q, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            target = q * n
            slack = 0.01 * n + 1
            assert lo - slack <= target <= hi + slack
    sample = jobs.sample_matches_by_edition(spark, tables_medium).collect()
    assert len({r["match_id"] for r in sample}) == len(sample)
    drawn = defaultdict(int)
    for r in sample:
        drawn[r["year"]] += 1
    for y, n in counts.items():
        assert abs(drawn[y] - 0.1 * n) <= 4 * (0.09 * n) ** 0.5 + 1
