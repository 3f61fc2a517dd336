"""All-or-nothing loading over random feedback batches: the table grows by the whole batch or not at all."""

import os
import shutil
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staylake.plans import ingest
from staylake.sources import Tables
from tests.conftest import data_dir

ratings = st.one_of(st.none(), st.integers(-1, 7))
texts = st.one_of(st.none(), st.sampled_from(["fine", "great stay", "  noisy  ", ""]))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(st.tuples(st.booleans(), texts, ratings), min_size=1, max_size=12))
def test_feedback_batches_load_whole_or_not_at_all(spark, batch):
    store = tempfile.mkdtemp(prefix="load-")
    for t in ("feedback", "reservation"):
        folder = os.path.join(store, f"{t}.parquet")
        os.makedirs(folder)
        shutil.copy(os.path.join(data_dir("sf0.001"), f"{t}.parquet"), os.path.join(folder, "part-0.parquet"))
    db = Tables.read(spark, store)
    stay = db.reservation.first().reservation_id
    rows = [(stay if known else -5, text, rating) for known, text, rating in batch]
    df = spark.createDataFrame(rows, "reservation_id bigint, feedback_response string, rating int")
    before = db.feedback.count()
    top = db.feedback.agg(F.max("feedback_id")).first()[0]
    load = ingest.add_feedback(db, df, location=store)
    valid = all(known and rating is not None and 1 <= rating <= 5 for known, _, rating in batch)
    after = Tables.read(spark, store).feedback
    assert load.accepted == valid
    assert after.count() == before + (len(batch) if valid else 0)
    if valid:
        ids = sorted(r.feedback_id for r in after.filter(F.col("feedback_id") > top).collect())
        assert ids == list(range(top + 1, top + 1 + len(batch)))
