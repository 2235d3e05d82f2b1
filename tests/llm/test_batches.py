import pytest
from pyspark.sql.functions import lit

from clinicmart.llm import token_files, workers
from clinicmart.llm.decontamination import drop_contaminated
from clinicmart.llm.quality import assess_quality
from clinicmart.llm.simhash import near_duplicate_groups
from clinicmart.llm.workers import SLICE_BYTES, bytes_and_offsets
from tests.helpers import create_df
from tests.llm.corpus import generate_text

TEXT = generate_text(1, 700)
COPIES = 1500
ITEM = "a b"

BATCH_TRANSFORMS = {
    "quality": lambda spark, docs, _: assess_quality(
        docs, create_df(spark, "doc_id bigint, quality int", [(1, 1)])
    ),
    "simhash": lambda spark, docs, _: near_duplicate_groups(docs),
    "overlaps": lambda spark, docs, _: drop_contaminated(
        docs, create_df(spark, "item_id int, text string", [(1, ITEM)])
    ),
    "tokens": lambda spark, docs, folder: token_files.write_token_files(
        docs, folder, sort=False
    ),
}


@pytest.mark.parametrize("name", BATCH_TRANSFORMS)
def test_python_workers_receive_all_texts_in_size_limited_batches(
    spark, tmp_path, monkeypatch, name
):
    log_path = str(tmp_path / "sizes")

    def record_size(texts):
        with open(log_path, "a") as log_file:
            print(bytes_and_offsets(texts)[1][-1], file=log_file)
        return [texts]

    def record_batch_sizes(batches):
        for batch in batches:
            record_size(batch["text"])
            yield batch

    monkeypatch.setattr(workers, "slices", record_size)
    monkeypatch.setattr(token_files, "_of_one_origin", record_batch_sizes)
    docs = (
        spark.range(COPIES, numPartitions=1)
        .toDF("doc_id")
        .withColumns({"text": lit(TEXT), "lang": lit("en")})
    )
    BATCH_TRANSFORMS[name](spark, docs, str(tmp_path / "tokens"))

    batch_sizes = list(map(int, (tmp_path / "sizes").read_text().split()))
    assert sum(batch_sizes) == COPIES * len(TEXT) + (
        len(ITEM) if name == "overlaps" else 0
    )
    assert max(batch_sizes) <= SLICE_BYTES + len(TEXT)


@pytest.mark.parametrize("own_limit", [None, "1m"])
def test_small_batches_preserves_session_limit_after_failure(spark, own_limit):
    session = spark.newSession()
    if own_limit:
        session.conf.set(workers.BATCH_BYTES_SETTING, own_limit)
    with pytest.raises(RuntimeError), workers.small_batches(session):
        assert session.conf.get(workers.BATCH_BYTES_SETTING) == (
            own_limit or str(SLICE_BYTES)
        )
        raise RuntimeError
    assert session.conf.get(workers.BATCH_BYTES_SETTING, None) == own_limit
