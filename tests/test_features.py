import json

import pytest

from cohortkit.models import categories
from cohortkit.models.features import FeatureSpec
from cohortkit.models.store import load_model, save_model
from cohortkit.operators.subsets import MEMBERSHIP
from cohortkit.operators.vocabulary import column_modes, vocabulary_table
from cohortkit.plans import preparation
from cohortkit.sources.outputs import OutputFolder
from cohortkit.sources.tables import load
from tests.comparing import assert_same_rows

SCHEMA = "`a b.c` int, flat double, empty double, branch string, tier string"
NUMERIC_COLUMNS = ["a b.c", "flat", "empty"]


@pytest.fixture(scope="module")
def train(table):
    rows = [(0, "Civil", "low"), (4, "CSE", "high"), (None, None, None)]
    return table(
        SCHEMA, [(number, 0.1, None, branch, tier) for number, branch, tier in rows]
    )


@pytest.fixture(scope="module")
def later(table):
    return table(
        SCHEMA, [(8, 1.1, 5.0, "cse", "mid"), (None, float("nan"), None, None, None)]
    )


@pytest.fixture(
    params=["", "INLINE_VALUES", "LISTED_BYTES", "LISTED_VALUES BROADCAST_VALUES"]
)
def any_vocabulary(request, monkeypatch):
    """Zero the inlining, in-memory or broadcast limits to exercise large-vocabulary code paths."""
    for limit in request.param.split():
        monkeypatch.setattr(categories, limit, 0)


def test_imputes_missing_values_and_one_hot_encodes_unseen_as_zeros(
    train, later, any_vocabulary
):
    encoder = FeatureSpec(NUMERIC_COLUMNS, ["branch"], ["tier"]).fit(train)
    assert encoder.feature_names == [
        *NUMERIC_COLUMNS,
        "branch_CSE",
        "branch_Civil",
        "tier",
    ]
    expected = [pytest.approx((6 / (8 / 3) ** 0.5, 1, 0, 0, 0, -1)), (0, 0, 0, 1, 0, 0)]
    assert (
        sorted(map(tuple, encoder.feature_table(later).collect()), reverse=True)
        == expected
    )
    vectors = [tuple(row.features) for row in encoder.with_vector(later).collect()]
    assert sorted(vectors, reverse=True) == expected


def test_unimputed_null_is_a_category_and_minmax_does_not_clip(
    spark, train, later, any_vocabulary, tmp_path
):
    spec = FeatureSpec(
        NUMERIC_COLUMNS,
        ["branch"],
        ["tier"],
        scaling="minmax",
        fill_numeric=False,
        fill_text=False,
        ordinal_orders={"tier": ["low", "mid", "high"]},
    )
    save_model(spark, spec.fit(train), str(tmp_path))
    assert load_model(spark, str(tmp_path)).feature_table(later).orderBy(
        "branch_null"
    ).collect() == [
        (2, 1, None, 0, 0, 0, 1),
        (None, None, None, 0, 0, 1, -1),
    ]


def test_subset_encoder_ignores_rows_outside_subset(train, later):
    spec = FeatureSpec(NUMERIC_COLUMNS, ["branch"], ["tier"])
    both_subsets_df = train.selectExpr("*", f"{0b11} AS {MEMBERSHIP}")
    second_only_df = later.selectExpr("*", f"{0b10} AS {MEMBERSHIP}")
    first_encoder, second_encoder = spec.fit_subsets(
        both_subsets_df.union(second_only_df), 2
    )
    assert first_encoder == spec.fit(train) != second_encoder


def test_one_hot_column_names_are_unique_ignoring_case(table):
    df = table("hostel string", [("Yes",), ("YES",), ("null",), (None,)])
    encoder = FeatureSpec(one_hot=["hostel"], fill_text=False).fit(df)
    assert encoder.feature_names == [
        "hostel_YES",
        "hostel_Yes#2",
        "hostel_null",
        "hostel_null#2",
    ]


def test_drops_rare_categories_only_when_min_count_is_set(spark):
    df = spark.range(100).selectExpr("if(id < 50, 'usual', string(id)) AS text")
    assert len(FeatureSpec(one_hot=["text"]).fit(df).feature_names) == 51
    assert FeatureSpec(one_hot=["text"], min_count=2).fit(df).feature_names == [
        "text_usual"
    ]


def test_raises_on_target_leakage_and_missing_columns(train):
    with pytest.raises(ValueError, match="among the features"):
        FeatureSpec.by_type(train, exclude=[]).check(train, "flat")
    with pytest.raises(ValueError, match="Missing required columns: flat"):
        FeatureSpec(["flat"]).fit(train).transform(train.drop("flat"))


def test_large_vocabulary_codes_are_contiguous_across_partitions(spark):
    df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 'hot', md5(string(id))) AS text"
    )
    vocab = vocabulary_table(df, ["text"], "id % 5 != 1").orderBy("category").toPandas()
    train_vocab = vocab[vocab.n_train > 0]
    assert list(train_vocab.code) == list(range(len(train_vocab)))
    assert set(vocab.drop(train_vocab.index).code) == {-1}
    assert column_modes(df, ["text"]) == {"text": "hot"}


def test_preprocessing_skips_missing_columns_and_saves_encoder(
    spark, messy_graduates, tmp_path
):
    messy_graduates.drop(columns=["city", "cgpa_tier"]).to_parquet(
        tmp_path / "graduates.parquet"
    )
    preparation.preprocess_train_test(spark, str(tmp_path), str(tmp_path))
    out = OutputFolder(spark, str(tmp_path))
    feature_order = json.loads((tmp_path / "features.json").read_text())[
        "feature_order"
    ]
    assert out.read("train").columns == [
        "record_id",
        *feature_order,
        "placement_status",
    ]
    assert feature_order[-1] == "college_tier" and "gender_Female" in feature_order
    raw_df = load(spark, str(tmp_path), "graduates").join(
        out.read("test"), "record_id", "left_semi"
    )
    encoder = load_model(spark, out.current("encoder"))
    reencoded_df = encoder.feature_table(raw_df, ["record_id"], ["placement_status"])
    assert_same_rows(reencoded_df.toArrow(), out.read("test").toArrow(), tolerance=0)


def test_separated_features_and_labels_join_on_record_id(
    spark, messy_dir, messy_graduates, tmp_path
):
    preparation.separate_features_and_target(spark, messy_dir, str(tmp_path))
    out = OutputFolder(spark, str(tmp_path))
    assert "salary_package" not in out.read("features").columns
    joined_df = out.read("features").join(out.read("labels"), "record_id")
    assert joined_df.count() == len(messy_graduates)
