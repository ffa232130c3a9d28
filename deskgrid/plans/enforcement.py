"""Load tables under the schema's rules, and set aside every row that breaks one.

Parents load before children, so refusing a row also refuses what depends on
it. Each table is written once, its refused rows in a folder of their own
with the rules that they break.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from deskgrid.operators.claims import first_come
from deskgrid.plans.quality import CHECKS, FOREIGN_KEYS, LARGE, LENGTHS, UNIQUE, broken_rules, dealt, values_text
from deskgrid.session import fresh_folder
from deskgrid.sources.schemas import PRIMARY_KEYS
from deskgrid.sources.tables import Tables, load_tables, read_requests

# All tables with their keys, parents before children.
KEYS = {
    name: PRIMARY_KEYS[name]
    for name in (
        "departments", "positions", "employees", "rooms", "assignments", "room_amenities", "access_permissions",
        "bookings", "booking_approvals", "room_access_log", "system_logs", "unlock_requests",
    )
} | {"user_credentials": ("user_id",)}
UNIQUE_VALUES = UNIQUE | {"user_credentials": ["username"]}
PARENTS = [*FOREIGN_KEYS, ("user_credentials", "employee_id", "employees", "employee_id")]
MOST_CHARACTERS = LENGTHS | {"user_credentials": {"username": 100}}
OUTCOME = (StructField("rules", ArrayType(StringType())), StructField("refused", BooleanType()))


@dataclass(frozen=True)
class Store:
    """A folder of tables loaded under the rules; ``schemas`` has the columns of each."""

    spark: SparkSession
    folder: str
    schemas: dict[str, StructType]

    def _read(self, table: str) -> DataFrame:
        schema = StructType([*self.schemas[table], *OUTCOME])
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}")

    def loaded(self, table: str) -> DataFrame:
        return self._read(table).where("not refused").select(self.schemas[table].names)

    def quarantine(self, table: str) -> DataFrame:
        """The refused rows with all their columns and, in ``rules``, what they break."""
        return self._read(table).where("refused").drop("refused")


def _with_broken_rules(rows: DataFrame, table: str, store: Store) -> DataFrame:
    """``rows`` with ``rules``: bad values, overlong texts, empty keys and parents that weren't loaded."""
    empty_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in KEYS[table]])
    own = broken_rules(CHECKS.get(table, []), MOST_CHARACTERS.get(table, {}))
    rules = [own, F.array(F.when(empty_key, "pk"))]
    columns = rows.columns
    for child, column, parent, key in PARENTS:
        if child == table:
            known = store.loaded(parent).select(F.col(key).alias(column), F.lit(True).alias(f"known {column}"))
            if parent in LARGE:
                known, rows = dealt(known, parent, column).hint("shuffle_hash"), dealt(rows, table, column)
            rows = rows.join(known, column, "left")
            orphan = F.col(column).isNotNull() & F.col(f"known {column}").isNull()
            rules.append(F.array(F.when(orphan, f"fk:{column}")))
    return rows.select(*columns, F.array_compact(F.concat(*rules)).alias("rules"))


def enforce_table(rows: DataFrame, table: str, store: Store) -> DataFrame:
    """The distinct ``rows`` with ``rules``, the names of all rules that each breaks on its turn, and ``refused``.

    Rows take turns by ascending key. A key or unique value belongs to the
    first row that breaks no rule; later ones with it are refused. Different
    rows with one key take turns in a fixed, arbitrary order. Only rows that
    share a key or unique value with a different row are compared.
    """
    names = {"key": "pk"} | {column: f"unique:{column}" for column in UNIQUE_VALUES.get(table, [])}
    turn = F.struct(*KEYS[table], F.xxhash64(*rows.columns).alias("row")).alias("turn")
    key = F.struct(*KEYS[table]).alias("key")
    examined = dealt(_with_broken_rules(rows, table, store).select("*", turn, key), table, "key")
    contested = []
    for value in names:
        valued = rows.select("*", turn, key).where(F.col(value).isNotNull()).select(value, "turn")
        shared = dealt(valued, table, value).groupBy(value)
        twice = shared.agg((F.min("turn") != F.max("turn")).alias("twice")).where("twice").select(value)
        contested.append(examined.join(twice, value, "left_semi").where(F.size("rules") == 0).select("turn", *names))
    holders = first_come(reduce(DataFrame.unionByName, contested).distinct(), "turn", list(names))
    rules = [F.col("rules")]
    for value, rule in () if holders.isEmpty() else names.items():
        holder = holders.where(F.col(value).isNotNull()).select(value, F.col("turn").alias(f"holder of {value}"))
        examined = examined.join(holder, value, "left")
        rules.append(F.array(F.when(F.col("turn") > F.col(f"holder of {value}"), rule)))
    judged = examined.select(*rows.columns, F.array_distinct(F.array_compact(F.concat(*rules))).alias("rules"))
    return dealt(judged, table, *KEYS[table]).distinct().withColumn("refused", F.size("rules") > 0)


def enforce_constraints(tables: Tables, credentials: DataFrame, folder: str | None = None) -> Store:
    """Load all tables into an empty store under ``folder``, by default a fresh shared one.

    NULL passes every rule but that of the primary key. Exact repeats load
    once. Auditing the loaded tables finds nothing.
    """
    spark = credentials.sparkSession
    frames = dict(tables.items()) | {"user_credentials": credentials}
    store = Store(spark, (folder or fresh_folder(spark, "store")).rstrip("/"), {name: df.schema for name, df in frames.items()})
    for table in KEYS:
        enforce_table(frames[table], table, store).write.partitionBy("refused").parquet(f"{store.folder}/{table}")
    return store


def refused_rows(store: Store) -> DataFrame:
    """``(table_name, rule, key)`` for each refused key and rule that it breaks."""
    found = []
    for table, key in KEYS.items():
        rows = store.quarantine(table)
        found.append(rows.select(F.lit(table).alias("table_name"), F.explode("rules").alias("rule"), values_text(key, rows.schema).alias("key")))
    return reduce(DataFrame.unionByName, found).distinct()


def enforce_constraints_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load the stored tables under the rules; write them and the quarantine; return what was refused."""
    tables = load_tables(spark, folder)
    return refused_rows(enforce_constraints(tables, read_requests(spark, folder, "user_credentials"), out))
