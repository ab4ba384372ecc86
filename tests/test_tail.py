"""Following growing log files: every cut gives the lines of the whole file."""

from __future__ import annotations

import io
import os
import random
import re
import tempfile

from logscope.sources import tail
from logscope.sources.logfiles import read_log
from logscope.sources.requests import parsed_lines
from logscope.streaming.jobs import follow_log_files, read_followed


def test_every_way_to_cut_a_file_gives_its_lines(monkeypatch):
    monkeypatch.setattr(tail, "LOOK_BACK", 3)
    rng = random.Random(4)
    for _ in range(2_000):
        data = bytes(rng.choices(b"ab\r\n", k=rng.randrange(25)))
        want = re.split(rb"\r\n|\r|\n", data)[:-1]
        cuts = sorted({0, len(data), *(rng.randrange(len(data) + 1) for _ in range(rng.randrange(5)))})
        got = [line for a, b in zip(cuts, cuts[1:]) for line in tail.lines_between(io.BytesIO(data[:b]), a, b)]
        assert got == want, (data, cuts)


def test_small_files_share_tasks():
    small, large = {f"s{i:04d}": 1_000 for i in range(3_000)}, {"t": 5 * tail.RANGE_BYTES}
    tasks = tail.TailReader("/logs").partitions({"s0000": 1_000, "t": 7}, small | large)
    assert len(tasks) < 60
    read = {}
    for part in (part for task in tasks for part in task.ranges):
        assert part.begin == read.get(part.name, 7 if part.name == "t" else 0)
        assert part.end - part.begin <= tail.RANGE_BYTES
        read[part.name] = part.end
    assert read == {name: size for name, size in (small | large).items() if name != "s0000"}


def test_files_are_followed_while_they_grow(spark, monkeypatch):
    monkeypatch.setattr(tail, "RANGE_BYTES", 64)
    rng, root = random.Random(5), tempfile.mkdtemp(prefix="logscope-tail-")
    # Made-up lines; one server closes them as Windows does, and the last line of a file is cut short.
    line = lambda i: b'h%d - - [01/Jul/2024:00:00:%02d -0400] "GET /caf\xe9 HTTP/1.0" 200 %d' % (i % 3, i % 60, i)
    whole = {f"{s}/2024-07-01/access.log": end.join(line(i) if i % 7 else b"" for i in range(40)) + end for s, end in (("edge 1", b"\r\n"), ("edge-2", b"\n"), ("late", b"\r"))}
    written = dict.fromkeys(whole, 0)
    for step in range(4):
        for name, data in whole.items():
            if name.startswith("late") and step < 2:
                continue
            size = len(data) if step == 3 else rng.randrange(written[name], len(data))
            os.makedirs(os.path.dirname(f"{root}/logs/{name}"), exist_ok=True)
            with open(f"{root}/logs/{name}", "ab") as file:
                file.write(data[written[name]:size])
            written[name] = size
        # Each step starts again from the saved progress.
        follow_log_files(tail.follow(spark, f"{root}/logs"), f"{root}/table", f"{root}/progress", available_now=True).awaitTermination()
        got = read_followed(spark, f"{root}/table").select("file_name", "line_no", "record").collect()
        want = [(name, n, text.decode("cp1252")) for name, size in written.items()
                for n, text in enumerate(re.split(rb"\r\n|\r|\n", whole[name][:size])[:-1], 1)]
        assert sorted(map(tuple, got)) == sorted(want)
    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    assert rows(read_followed(spark, f"{root}/table")) == rows(parsed_lines(read_log(spark, f"{root}/logs")))
