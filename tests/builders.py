"""Small hand-made inputs for the tests (all values are made up for the tests)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waitlens.schema import FACT_COLUMNS, FACT_SCHEMA, RAW_SCHEMA


def raw_rows(spark: SparkSession, rows: list[dict], source_file: str = "release_test.xlsx") -> DataFrame:
    defaults = {
        "source_file": source_file,
        "FISCAL_YEAR": "2023/24",
        "QUARTER": "Q1",
        "HEALTH_AUTHORITY": "North Health Authority",
        "HOSPITAL_NAME": "General Hospital",
        "PROCEDURE_GROUP": "Knee Arthroplasty",
        "WAITING": "10",
        "COMPLETED": "10",
        "PERCENTILE_COMP_50TH": "10.0",
        "PERCENTILE_COMP_90TH": "20.0",
    }
    names = [f.name for f in RAW_SCHEMA.fields]
    data = [tuple({**defaults, **r}[n] for n in names) for r in rows]
    return spark.createDataFrame(data, RAW_SCHEMA)


def fact_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Fact rows with consistent derived columns; give year, quarter and measures."""
    out = []
    for r in rows:
        y = r.get("fiscal_year_start", 2023)
        q = r.get("quarter_number", 1)
        p50 = r.get("percentile_comp_50th", 10.0)
        completed = r.get("completed", 10)
        d = {
            "fiscal_year": f"{y}/{(y + 1) % 100:02d}",
            "quarter": f"Q{q}",
            "health_authority": "North Health Authority",
            "hospital_name": "General Hospital",
            "procedure_group": "Knee Arthroplasty",
            "waiting": 10,
            "completed": completed,
            "percentile_comp_50th": p50,
            "percentile_comp_90th": 20.0,
            "percentile_suppressed": p50 is None,
            "anomalous_percentile": p50 is None and (completed or 0) > 0,
            "fiscal_year_start": y,
            "quarter_number": q,
            "period_sort_key": y * 10 + q,
            "covid_flag": y in (2020, 2021),
            "provisional_flag": y == 2024,
        }
        d.update({k: v for k, v in r.items() if k in FACT_COLUMNS})
        if "percentile_comp_50th" in r:
            d["percentile_suppressed"] = r["percentile_comp_50th"] is None
            d["anomalous_percentile"] = d["percentile_suppressed"] and (d["completed"] or 0) > 0
        for c in ("percentile_comp_50th", "percentile_comp_90th"):
            if d[c] is not None:
                d[c] = float(d[c])
        out.append(tuple(d[c] for c in FACT_COLUMNS))
    return spark.createDataFrame(out, FACT_SCHEMA)
