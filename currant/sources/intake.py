"""Landed intake of the curriculum API, read with declared schemas.

Each table is a Parquet dataset named after the table inside an intake folder
(``<folder>/<name>.parquet``).  Schemas are declared, never inferred, so a
drifting file fails loudly instead of changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TS = T.TimestampNTZType()

PRACTICE_FIELDS = [
    "discipline_code", "title", "year", "authors", "op_leader", "language", "qualification",
    "kind_of_practice", "type_of_practice", "way_of_doing_practice", "format_practice",
    "features_content_and_internship", "features_internship", "additional_reporting_materials",
    "form_of_certification_tools", "passed_great_mark", "passed_good_mark",
    "passed_satisfactorily_mark", "not_passed_mark", "evaluation_tools_current_control",
    "prac_isu_id", "ze_v_sem", "evaluation_tools_v_sem", "number_of_semesters", "practice_base",
    "structural_unit", "editors", "bibliographic_reference", "prerequisites", "outcomes",
]

DESCRIPTION_FIELDS = [
    "plan_type", "direction_id", "ns_id", "direction_code", "direction_name", "edu_program_id",
    "edu_program_name", "faculty_id", "faculty_name", "training_period", "university_partner",
    "up_country", "lang", "military_department", "total_intensity", "ognp_id", "ognp_name",
    "selection_year",
]


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "plan_fetches": _struct(
        ("fetch_ts", _TS), ("received_ts", _TS), ("page", T.IntegerType()),
        ("position", T.IntegerType()), ("id", T.LongType()),
        ("academic_plan_in_field_of_study", T.StringType()),
        ("wp_in_academic_plan", T.StringType())),
    "unit_fetches": _struct(
        ("fetch_ts", _TS), ("fak_id", T.LongType()), ("fak_title", T.StringType()),
        ("position", T.IntegerType()), ("wp_list", T.StringType())),
    "plan_detail_responses": _struct(
        ("fetch_ts", _TS), ("request_id", T.LongType()), ("status_code", T.IntegerType()),
        ("body", T.StringType())),
    "plan_structure_responses": _struct(
        ("fetch_ts", _TS), ("request_id", T.LongType()), ("status_code", T.IntegerType()),
        ("body", T.StringType())),
    "assessment_pages": _struct(
        ("fetch_ts", _TS), ("page", T.IntegerType()), ("body", T.StringType())),
    "markup_responses": _struct(
        ("fetch_ts", _TS), ("request_code", T.StringType()), ("status_code", T.IntegerType()),
        ("body", T.StringType())),
    "practice_records": _struct(
        ("id", T.LongType()), *[(f, T.StringType()) for f in PRACTICE_FIELDS],
        ("fetch_ts", _TS), ("page", T.IntegerType()), ("position", T.IntegerType())),
    "plan_descriptions": _struct(
        ("id", T.LongType()),
        *[(f, T.BooleanType() if f == "military_department" else T.StringType())
          for f in DESCRIPTION_FIELDS]),
}

INTAKE_TABLES = list(SCHEMAS)


def read_intake(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed intake table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Intake:
    """Lazy access to every intake table of one landing folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_intake(self.spark, self.folder, name)
        raise AttributeError(name)
