"""Declared schemas of the control-monitoring tables and their readers.

Tables are stored as Parquet, one dataset per table, below a data folder.
Reading with the declared schema keeps company codes as text (``0042``),
fixes integer widths and reads timestamps as zone-free values, whatever the
writer inferred. Callers pass the columns they need so that the scan reads
only those (Parquet column pruning); a table that is later filtered gets the
filter pushed into the scan by Catalyst.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
B = T.BooleanType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The source status tables merged by staging, with provenance columns.
CONTROL_ACTIONS = _schema(
    ("database_name", S), ("schema_name", S), ("table_name", S), ("ccs_id", I),
    ("ccs_key", S), ("ccs_ccm_code", S), ("ccs_ccm_name", S), ("ccs_usr_login", S),
    ("ccs_usr_name", S), ("ccs_date", TS), ("ccs_status", I), ("ccs_comment", S),
    ("ccs_file", S),
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "control_actions": CONTROL_ACTIONS,
    "companies": _schema(("cpy_code", S), ("cpy_label", S)),
    "ccm_rules": _schema(
        ("ccm_id", L), ("ccm_xcpy", S), ("ccm_code", S), ("ccm_name", S),
        ("ccm_monitoring_name", S), ("ccm_xrpt", S), ("ccm_active", B),
    ),
    "action_statuses": _schema(("csa_id", L), ("csa_status", S)),
    "app_users": _schema(
        ("usr_id", L), ("usr_xpfl", L), ("usr_login", S), ("usr_sname", S), ("usr_fname", S),
        ("usr_pwd", S), ("usr_pwdinit", B), ("usr_pwddate", TS), ("usr_active", B),
        ("usr_langage", S), ("usr_virtualpath", S), ("usr_physicalpath", S), ("usr_isuser", B),
        ("usr_isadmin", B), ("usr_email", S), ("usr_isfunctional", B),
    ),
    "profiles": _schema(("pfl_id", L), ("pfl_code", S), ("pfl_label", S)),
    "profile_companies": _schema(("pcp_xpfl", L), ("pcp_xcpy", S)),
    "user_assignments": _schema(("cus_xusr", L), ("cus_xpfc", I), ("cus_xccm", L)),
    "report_config": _schema(
        ("rpt_code", S), ("rpt_label", S), ("rpt_module", S), ("rpt_selected", I),
        ("rpt_import_map", S), ("rpt_order", I), ("rpt_updated", TS),
    ),
    "catalog_units": _schema(
        ("database_name", S), ("schema_name", S), ("table_name", S), ("object_id", L),
        ("type", S), ("is_ms_shipped", I), ("index_id", I), ("partition_number", I),
        ("rows", L), ("total_pages", L), ("used_pages", L), ("unit_type", S),
    ),
    "build_log": _schema(
        ("log_id", L), ("log_date", TS), ("log_module", S), ("log_message", S),
        ("log_type", S), ("fk_htr_id", L),
    ),
    "import_history": _schema(
        ("htr_id", L), ("htr_warning", I), ("htr_message", S), ("htr_date_start", TS),
        ("htr_date_end", TS), ("htr_date_import", TS), ("htr_time_import", S),
        ("htr_idsyst_target", S), ("htr_mandant_target", S),
    ),
    "rule_service_levels": _schema(("rsl_code", S), ("rsl_days", I)),
}

# The twelve tables of a control-monitoring data set, in dump order.
DATA_SET_TABLES = tuple(name for name in TABLE_SCHEMAS if name != "rule_service_levels")

# Users' password hashes: never selected by any report.
SECRET_COLUMNS = {"app_users": ("usr_pwd",)}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, columns: Iterable[str] | None = None
) -> DataFrame:
    """Read one table with its declared schema, optionally only some columns."""
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def scan_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a whole table or view: every row and column, repeats included.

    With a schema, the columns are read as declared (text stays text, so
    ``0042`` keeps its leading zeros); without one, the source's own types
    are used.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


class Tables:
    """Lazy accessor for the tables of one data folder.

    ``Tables(spark, path).control_actions`` reads the table with its
    declared schema; ``.get(name, cols)`` reads only some columns.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def get(self, name: str, columns: Iterable[str] | None = None) -> DataFrame:
        return read_table(self.spark, self.data_dir, name, columns)

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return self.get(name)
        raise AttributeError(name)
