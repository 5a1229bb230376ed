from accordant.dataflow.limits import RECORDS_PER_BLOCK, MAX_UNSPLIT_UPLOAD_BYTES
from accordant.sources.folders import read_folder
from accordant.sources.uploads import ParsedUploads
from tests.support import assert_same_rows, create_df

# Synthetic test files, including malformed ones.
ROWS = "".join(
    f'Côte {n};"a\n\nb ""{n}"""\r\n\r\nshort {n}\r\nlong;{n};x\r\n' for n in range(12)
)
FILES = {
    "0.csv": b"country,gdp\nsmall,1\n",
    "1.csv": b"",
    "a [1] {x} 5%.csv": f'"country";note\r\n{ROWS}'.encode("utf-8-sig"),
    "b.csv": ("\n" * 300 + f"nation;remark\n{ROWS}").encode("latin-1"),
    "c.csv": b"country\tgdp\r" + b"".join(b"Land\t%d\r" % n for n in range(60)),
    "d.csv": f'country;note\n{ROWS}open;"never closed'.encode(),
    "e.csv": b";\n" + b"\n" * 300,
}


def test_oversized_files_read_in_splits_match_unsplit_uploads(spark, tmp_path):
    for name, content in FILES.items():
        (tmp_path / name).write_bytes(content)
    session = spark.newSession()
    for setting in (
        MAX_UNSPLIT_UPLOAD_BYTES.setting,
        "spark.sql.sources.binaryFile.maxLength",
    ):
        session.conf.set(setting, "100")
    session.conf.set("spark.sql.files.maxPartitionBytes", "250")
    session.conf.set(RECORDS_PER_BLOCK.setting, "7")

    parsed = read_folder(session, str(tmp_path))
    rows = [(source_id, *file) for source_id, file in enumerate(FILES.items())]
    unsplit = ParsedUploads(
        create_df(spark, "source_id long, file_name string, file_bytes binary", rows)
    )
    metadata_exprs = (
        "source_id",
        "file_name",
        "string(header)",
        "row_count",
        "malformed_rows",
        "string(first_rows)",
    )
    assert_same_rows(
        parsed.files().selectExpr(*metadata_exprs),
        unsplit.files().selectExpr(*metadata_exprs),
    )
    assert_same_rows(parsed.cells(), unsplit.cells())


def test_small_files_are_packed_into_few_tasks(spark, tmp_path):
    for i in range(640):
        (tmp_path / f"{i}.csv").write_bytes(FILES["0.csv"])
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    assert read_folder(spark, str(tmp_path)).files().filter("readable").count() == 640
    jobs = [
        tracker.getJobInfo(job_id)
        for job_id in set(tracker.getJobIdsForGroup()) - previous_job_ids
    ]
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) < 16
