"""The log source reads each complete line once, over restarts and growing files; all lines are made up."""

import json
import os

import pytest

from carepipe.streaming import message_log as log


def append(folder, name, text):
    with open(os.path.join(folder, name), "ab") as file:
        file.write(text.encode())


@pytest.mark.parametrize("part_bytes", [1, 7, 10, 1000])
def test_parts_hold_each_line_once(tmp_path, monkeypatch, part_bytes):
    monkeypatch.setattr(log, "PART_BYTES", part_bytes)
    lines = ["a", "", "long line " * 5, "é", "x", "y"]
    append(tmp_path, "one", "\n".join(lines) + "\nunfinished")
    reader = log.LogReader(str(tmp_path))
    end = reader.latestOffset()
    for start, rest in (({}, lines), ({"one": 2}, lines[1:]), (end, [])):
        assert [row[2] for part in reader.partitions(start, end) for row in reader.read(part)] == rest


def test_restarts_neither_lose_nor_repeat_messages(spark, tmp_path):
    source, out, state = (str(tmp_path / name) for name in ("source", "out", "state"))
    os.mkdir(source)

    def message(i):
        return json.dumps({"message_id": f"m{i}", "publish_time": "2026-12-01T08:00:00Z", "payload": f'{{"n": {i}}}'})

    def run():
        (log.read_message_log(spark, source).writeStream.format("parquet").option("path", out).option("checkpointLocation", state)
         .trigger(availableNow=True).start().awaitTermination())
        return sorted(r.message_id or r.payload for r in spark.read.parquet(out).collect())

    append(source, "first", message(1) + "\n" + message(2)[:20])
    assert run() == ["m1"]
    append(source, "first", message(2)[20:] + "\nno json\n")
    append(source, "second", message(3) + "\n")
    assert run() == run() == ["m1", "m2", "m3", "no json"]
