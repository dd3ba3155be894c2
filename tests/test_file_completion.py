"""File completion from a stream that stops, fails and goes on. Files and lines are made up for the test."""

import datetime as dt
import itertools
import random

import pytest

from farolkit.sources.tables import PortfolioTables
from farolkit.streaming import completion

START = dt.datetime(2024, 5, 2)
DECLARED = {1: 40, 2: 10, 3: 500, 4: None, 5: 0, 6: 3, 7: 1, 8: 40}


@pytest.fixture(scope="module")
def lines():
    """(extract_id, line_id, loaded_at) in landing order: ties, repeated lines, files without lines."""
    rng, found = random.Random(1), []
    for k in range(600):
        found.append((rng.choice([1, 1, 1, 2, 3, 4, 5, 8, 99]), 1000 + k, START + dt.timedelta(hours=k // 7)))
        if k % 5 == 0:
            found.append(rng.choice(found))
    found.append((6, 5000, START + dt.timedelta(days=200)))
    return found


def run(spark, tmp_path, lines, steps):
    """Land the lines in several files, count after each step, and return the tables and the work folder."""
    source, work = tmp_path / "landed", str(tmp_path / "work")
    schema = "extract_id long, line_id long, loaded_at timestamp_ntz"
    files = [(k, "rows", declared, START - dt.timedelta(days=1)) for k, declared in DECLARED.items()] + [(50, "upload", 1, START)]
    tables = PortfolioTables(spark, "").replaced(
        holding_rows=spark.createDataFrame([], schema),
        extract_files=spark.createDataFrame(files, "extract_id long, delivery string, declared_rows long, uploaded_at timestamp_ntz"))
    size = -(-len(lines) // steps)
    for step in range(steps):
        spark.createDataFrame(lines[step * size:(step + 1) * size], schema).repartition(2).write.parquet(str(source / f"step_{step:02}"))
        yield lambda: completion.run_file_completion(tables, str(source / "*"), work), tables, work


def expected(lines):
    first = {}
    for file, line, at in lines:
        first[file, line] = min(at, first.get((file, line), at))
    found = {}
    for file, declared in DECLARED.items():
        times = sorted(at for (f, _), at in first.items() if f == file)
        done = START - dt.timedelta(days=1) if declared == 0 else times[declared - 1] if declared and declared <= len(times) else None
        found[file] = (declared, len(times), done)
    return found


@pytest.mark.parametrize("steps", [1, 4])
def test_files_complete_once(spark, tmp_path, lines, steps, monkeypatch):
    for step, (count, tables, work) in enumerate(run(spark, tmp_path, lines, steps)):
        if step == 2:  # the third batch fails after its lines were saved, and is repeated
            with monkeypatch.context() as broken:
                broken.setattr(completion, "_reached", lambda *_: 1 / 0)
                with pytest.raises(Exception):
                    count()
        count()
    found = {r.extract_id: tuple(r)[1:] for r in completion.file_completion(tables, work).collect()}
    assert found == expected(lines)
    signals = [(r.extract_id, r.complete_at) for r in completion.completion_signals(spark, work).collect()]
    assert sorted(signals) == [(file, done) for file, (declared, _, done) in expected(lines).items() if done and declared]


def test_no_lines(spark, tmp_path):
    (count, tables, work), = itertools.islice(run(spark, tmp_path, [], 1), 1)
    count()
    assert {r.extract_id: r.lines for r in completion.file_completion(tables, work).collect()} == dict.fromkeys(DECLARED, 0)
