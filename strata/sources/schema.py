"""The stored schema of the recordings, and holding files against it.

Models are trained and served by column name, and the order of the columns decides which of two correlated features
stays. So a file counts as recordings only if it has exactly the columns of the schema, each with its type.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.functions import sql

#: The columns of the recordings in order. ``{a..b}`` stands for a run of numbers, padded as its first one is written.
#: The type is double unless it follows the name.
RECORDING_COLUMNS = """
id bigint, gender bigint, ppe, dfa, rpde, num_pulses bigint, num_periods bigint, mean_period, std_period,
jitter_local, jitter_abs, jitter_rap, jitter_ppq5, jitter_ddp,
shimmer_local, shimmer_db, shimmer_apq3, shimmer_apq5, shimmer_apq11, shimmer_dda,
harm_autocorr, noise_to_harm, harm_to_noise, intensity_min, intensity_max, intensity_mean, f{1..4}, b{1..4},
glottal_quotient, glottal_quotient_std, gne_ratio, gne_std, vfer_mean, vfer_std, vfer_entropy,
imf_snr_seo, imf_snr_tkeo, imf_snr_entropy, imf_nsr_seo, imf_nsr_tkeo, imf_nsr_entropy, channels,
mean_log_energy, std_log_energy, mean_delta_log_energy, std_delta_log_energy,
mean_mfcc_coef_{00..12}, mean_mfcc_delta_{00..12}, mean_mfcc_delta2_{00..12},
std_mfcc_coef_{00..12}, std_mfcc_delta_{00..12}, std_mfcc_delta2_{00..12},
wav_energy_a{1..10}, wav_energy_d{1..10}, wav_entropy_shannon_a{1..10}, wav_entropy_shannon_d{1..10},
wav_entropy_log_a{1..10}, wav_entropy_log_d{1..10}, wav_tkeo_mean_a{1..10}, wav_tkeo_mean_d{1..10},
wav_tkeo_std_a{1..10}, wav_tkeo_std_d{1..10}, wav_mean_a{1..10}, wav_mean_d{1..10}, wav_std_a{1..10}, wav_std_d{1..10},
ltas_band_{01..52}, tqwt_energy_dec_{01..36}, tqwt_entropy_shannon_dec_{01..36}, tqwt_entropy_log_dec_{01..36},
tqwt_tkeo_mean_dec_{01..36}, tqwt_tkeo_std_dec_{01..36}, tqwt_median_dec_{01..36}, tqwt_mean_dec_{01..36},
tqwt_std_dec_{01..36}, tqwt_min_dec_{01..36}, tqwt_max_dec_{01..36}, tqwt_skewness_dec_{01..36},
tqwt_kurtosis_dec_{01..36}, class int
"""


def parse_columns(text: str) -> T.StructType:
    """The schema that a list of columns in the form of ``RECORDING_COLUMNS`` states."""
    types = {"": T.DoubleType(), "bigint": T.LongType(), "int": T.IntegerType()}
    schema = T.StructType()
    for entry in re.split(r"\s*,\s*", text.strip()):
        name, _, kind = entry.partition(" ")
        run = re.fullmatch(r"(.*)\{(\d+)\.\.(\d+)\}", name)
        numbers = [f"{number:0{len(run[2])}d}" for number in range(int(run[2]), int(run[3]) + 1)] if run else [""]
        for number in numbers:
            schema.add((run[1] if run else name) + number, types[kind])
    return schema


def recordings_schema() -> T.StructType:
    return parse_columns(RECORDING_COLUMNS)


def column_fault(columns: list[str], schema: T.StructType) -> tuple[str, str] | None:
    """The first column that is missing, else the first one too many: reason and name. Names are matched exactly."""
    for name in schema.names:
        if columns.count(name) != 1:
            return ("missing_column" if name not in columns else "extra_column"), name
    return next((("extra_column", name) for name in columns if name not in schema.names), None)


def read_raw(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    """A delivered file as it is: Parquet with its own types, or a headed CSV as text."""
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        return spark.read.option("header", True).option("inferSchema", False).csv(path)
    raise ValueError(f"unsupported recordings format {fmt!r}")


def file_fault(raw: DataFrame, schema: T.StructType) -> tuple[str, str] | None:
    """Why a file does not fit the schema (``missing_column``, ``extra_column`` or ``wrong_type``), and its column.

    The type of a text column is checked by its values, in one pass; any other column must have exactly its type.
    """
    fault = column_fault(raw.columns, schema)
    if fault:
        return fault
    texts = []
    for field in schema:
        have = raw.schema[field.name].dataType
        if have == T.StringType() != field.dataType:
            texts.append(field)
        elif have != field.dataType:
            return "wrong_type", field.name
    if not texts:
        return None
    wrong = sql.array_of(
        f"({sql.quote(f.name)} IS NOT NULL AND try_cast({sql.quote(f.name)} AS {f.dataType.simpleString()}) IS NULL)" for f in texts)
    first = raw.selectExpr(f"array_position({wrong}, true) AS place").where("place > 0").agg({"place": "min"}).first()[0]
    return ("wrong_type", texts[first - 1].name) if first else None


def with_schema(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """The columns in the schema's order and with its types."""
    return raw.selectExpr(*[f"CAST({sql.quote(f.name)} AS {f.dataType.simpleString()}) AS {sql.quote(f.name)}" for f in schema])
