"""Column roles and valid ranges for student records, shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from cohortkit.models.features import FeatureSpec
from cohortkit.operators.cleaning import ValidRange
from cohortkit.operators.metrics import binary_label
from cohortkit.operators.splits import assign_folds, train_test_split
from cohortkit.sources.tables import load

RECORD = "record_id"
STUDENT = "student_id"
LABEL = "placement_status"
SALARY = "salary_package"
IDENTIFIERS = (RECORD, STUDENT, "college_id", "batch_year")

NOMINAL = (
    "gender",
    "city",
    "branch",
    "specialisation",
    "hostel",
    "history_of_backlogs",
)
ORDINAL = ("college_tier", "cgpa_tier")
CATEGORIES = (*NOMINAL, *ORDINAL)

SEMESTER_GRADES = tuple(f"sgpa_sem{semester}" for semester in range(1, 9))
COUNTS = ("internships", "projects", "workshops", "certifications", "publications")
ASSESSMENTS = (
    "aptitude_test_score",
    "soft_skills_rating",
    "coding_test_score",
    "mock_interview_score",
)
ACHIEVEMENTS = ("cgpa", "attendance_percent", *COUNTS, *ASSESSMENTS, "extra_curricular")
NUMERIC_FEATURES = (*SEMESTER_GRADES, *ACHIEVEMENTS, "is_anomaly")
MEASURES = (*NUMERIC_FEATURES, LABEL, SALARY)

# Grades are out of 10, attendance is a percentage, and counts cannot be negative.
VALID_RANGES = {
    **dict.fromkeys((*SEMESTER_GRADES, "cgpa"), ValidRange(0, 10)),
    "attendance_percent": ValidRange(0, 100),
    **dict.fromkeys(COUNTS, ValidRange(0)),
}

# Columns that are often null. The cleaning step imputes them before validating ranges.
OFTEN_MISSING_COLUMNS = ("workshops", *ASSESSMENTS)

# The models exclude cgpa_tier, which is redundant with cgpa, and the college's anomaly flag.
MODEL_FEATURES = FeatureSpec(
    (*SEMESTER_GRADES, *ACHIEVEMENTS), (*NOMINAL, "college_tier")
)

TRAIN = "split = 'train'"
VALIDATION = "split = 'validation'"
TEST = "split = 'test'"


def split_graduates(
    spark: SparkSession, data_dir: str, *, stratified: bool
) -> DataFrame:
    """Load ``graduates`` and add an 80/20 ``split`` column that is consistent across jobs."""
    graduates = load(spark, data_dir, "graduates")
    return train_test_split(graduates, RECORD, stratify=LABEL if stratified else None)


def load_training_folds(
    spark: SparkSession, data_dir: str, num_folds: int
) -> DataFrame:
    """Load the training rows of the stratified split and assign them to stratified folds."""
    train_df = split_graduates(spark, data_dir, stratified=True).filter(TRAIN)
    return assign_folds(train_df, RECORD, num_folds, stratify=LABEL)


def select_label_and_score(scored: DataFrame) -> DataFrame:
    """Select the ``label`` and ``score`` columns expected by the metric operators."""
    return scored.selectExpr(f"{binary_label(LABEL)} AS label", "score")
