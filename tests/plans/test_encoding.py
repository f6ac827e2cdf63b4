from pyspark.ml.classification import DecisionTreeClassifier

from stayscore.plans.encoding import build_feature_table
from tests.support import exact_fits
from tests.support.frames import as_dict


def test_stored_feature_vectors_have_named_slots_and_are_mllib_compatible(
    spark, small_dir, tmp_path
):
    build_feature_table(spark, small_dir, str(tmp_path))
    training, test, slots = (
        spark.read.parquet(str(tmp_path / subdir))
        for subdir in ("vectors/split=train", "vectors/split=test", "slots")
    )
    customers = exact_fits.split(exact_fits.read(small_dir, "subscribers"))[1]
    slot_by_name = as_dict(slots, "name", "slot")
    vectors = as_dict(test, "customer_id", "features")
    assert sorted(vectors) == sorted(customers.customer_id)
    for customer in customers.itertuples():
        vector = vectors[customer.customer_id]
        assert vector[slot_by_name["tenure"]] == customer.tenure
        assert vector[slot_by_name["contract=Two year"]] == (
            customer.contract == "Two year"
        )
    assert DecisionTreeClassifier(maxDepth=1).fit(training).numFeatures == len(
        slot_by_name
    )
