import numpy as np
import pyarrow.parquet as pq

from stayscore.columns import CATEGORICAL_COLUMNS
from stayscore.sources.tables import table_path
from stayscore.streaming.customer_feed import stream_current_risk, stream_model_scoring
from tests.support import exact_fits
from tests.support.frames import as_dict
from tests.support.tables import customer, update, write_tables


def test_late_update_does_not_override_newer_upsert_or_delete(spark, tmp_path):
    def ingest_updates(*updates):
        data_dir = write_tables(tmp_path, subscriber_updates=updates)
        risk_df = stream_current_risk(spark, data_dir, str(tmp_path / "output"))
        return as_dict(risk_df, "customer_id", "update_id")

    deletes = update(2, 8, 10, "delete"), update(3, 9, 10, "delete")
    assert ingest_updates(update(1, 7, 10), *deletes) == {7: 1}
    assert ingest_updates(update(4, 7, 5), update(5, 8, 5), update(6, 9, 10)) == {
        7: 1,
        9: 6,
    }


def test_restart_reuses_saved_model_and_scores_each_update_once(
    spark, medium_dir, medium_split, exact_model, tmp_path
):
    customers, updates = (
        pq.read_table(table_path(medium_dir, name)).to_pylist()
        for name in ("subscribers", "subscriber_updates")
    )
    output_dir = str(tmp_path / "output")
    data_dir = write_tables(
        tmp_path, subscribers=customers, subscriber_updates=updates[1000:]
    )
    stream_model_scoring(spark, data_dir, output_dir)
    # These churned customers would change the scores if the model were retrained on restart.
    churned_customers = [customer(-n, churn="Yes") for n in range(1, 5000)]
    write_tables(
        tmp_path, subscribers=churned_customers, subscriber_updates=updates[:2000]
    )
    actual = (
        stream_model_scoring(spark, data_dir, output_dir)
        .toPandas()
        .sort_values("update_id")
    )

    upserts = exact_fits.read(medium_dir, "subscriber_updates").query(
        "change_kind != 'delete'"
    )
    records = exact_fits.prepare_labelled_records(
        upserts.drop_duplicates("update_id").sort_values("update_id")
    )
    training_categories = {
        name: medium_split[0][name].dropna() for name in CATEGORICAL_COLUMNS
    }
    all_seen = np.all(
        [records[name].isin(values) for name, values in training_categories.items()],
        axis=0,
    )
    is_scorable = records[["tenure", "monthly_charges"]].notna().all(axis=1).to_numpy()
    expected = exact_model.probabilities(records[all_seen & is_scorable])
    assert actual.update_id.tolist() == records.update_id.tolist()
    assert (actual.all_seen == all_seen).all() and not all_seen.all()
    assert (actual.probability.notna() == is_scorable).all()
    assert (
        exact_fits.fraction_within_tolerance(
            1e-3, actual.probability[all_seen & is_scorable], expected
        )
        > 0.99
    )
