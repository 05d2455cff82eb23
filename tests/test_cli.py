"""The command-line runner, run as a separate process like a user would."""

import json
import os
import subprocess
import sys

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def run_cli(*args: str) -> subprocess.CompletedProcess:
    env = {**os.environ, "PYTHONPATH": REPO}
    return subprocess.run([sys.executable, "-m", "terrastat", *args], capture_output=True,
                          text=True, timeout=600, env=env, cwd=REPO)


def test_list_names_every_job():
    out = run_cli("list")
    assert out.returncode == 0
    names = out.stdout.split()
    assert "report_kpis" in names and "register_full_refresh" in names and len(names) >= 95


def test_run_writes_json(sf0001, tmp_path):
    target = tmp_path / "kpis"
    out = run_cli("run", "report_kpis", "--data", sf0001, "--out", str(target),
                  "--format", "json")
    assert out.returncode == 0, out.stderr[-2000:]
    rows = [json.loads(line) for p in target.glob("part-*.json") for line in p.read_text()
            .splitlines()]
    assert len(rows) == 1 and set(rows[0]) == {"staff_per_site", "sites_per_area", "public_rate",
                                               "feminisation_rate", "geolocation_rate",
                                               "assignment_rate"}


def test_parameters_keep_their_declared_type():
    from terrastat.__main__ import _typed
    typed = _typed("staff_listing_page", {"site_id": "12", "search": "0001", "page": "2"})
    assert typed == {"site_id": "12", "search": "0001", "page": 2}
    assert _typed("site_detail", {"site_ids": "97,194"}) == {"site_ids": [97, 194]}
