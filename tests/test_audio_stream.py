"""The audio inbox as a stream."""

from scribeflow.streaming.audio import LISTING_TASKS, read_manifest, start_audio_manifest_stream


def test_work_of_a_trigger_does_not_grow_with_its_files(spark, tmp_path):
    inbox, out = tmp_path / "inbox", tmp_path / "out"
    inbox.mkdir()
    for i in range(300):
        (inbox / f"{i}.wav").write_bytes(b"x" * (i + 1))
    for _ in range(2):
        start_audio_manifest_stream(spark, str(inbox), str(out), str(tmp_path / "checkpoint")).awaitTermination()
    rows = read_manifest(spark, str(out)).collect()
    assert {r.file_name: r.size_bytes for r in rows} == {f"{i}.wav": i + 1 for i in range(300)} and len(rows) == 300
    slots = spark.sparkContext.defaultParallelism
    assert len([*out.glob("part-*")]) <= slots and int(spark.conf.get(LISTING_TASKS)) <= 4 * slots
