"""Small hand-built inputs. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from ticketyard.functions.times import wall_time
from ticketyard.schemas import STAGING, STAGING_TEXT_FIELDS
from ticketyard.sources.export_files import parsed_records

BATCH_1 = [
    'T1,Email,Returns,Refund,"Late, but ""ok""",O1,01-08-2023 00:00,02-08-2023 10:00,02-08-2023 10:30,2023-08-02,Lima,Books,10.50,5,Agent A,Sup 1,Mgr 1,0-30,Morning,5',
    "T2,Email,Returns,Pickup,,O2,31-08-2023 23:59,01-09-2023 09:00,01-09-2023 09:15,2023-09-01,Lima,Toys,20.005,,Agent A,Sup 1,Mgr 1,0-30,Morning,4",
    "T3,Inbound,Orders,Delay,,O3,01-09-2023 00:00,03-09-2023 12:00,03-09-2023 13:00,2023-09-03,Bogotá,Books,30,,Agent B,Sup 2,Mgr 1,>90,Night,1",
    "T4,Inbound,Orders,Delay,,,,05-08-2023 08:00,05-08-2023 08:02,2023-08-05,,,,,Agent B,Sup 2,Mgr 1,>90,Night,3",
    "T5,Outcall,Billing,,,O5,15-08-2023 12:00,16-08-2023 12:00,16-08-2023 12:10,2023-08-16,Bogotá,Toys,40,,Agent B,Sup 2,Mgr 1,>90,Night,2",
    "T6,Chat,Feedback,Praise,,O6,20-08-2023 07:30,21-08-2023 10:05,21-08-2023 10:00,2023-08-21,Lima,,,,Agent A,Sup 1,Mgr 1,0-30,Morning,4.5",
    "T7,Inbound,Orders,Delay,,O7,10-08-2023 10:00,11-08-2023 10:00,11-08-2023 10:20,2023-08-11,Lima,Books,0.5",
]

BATCH_2 = [
    "T1,Email,Returns,Refund,,O1,01-08-2023 00:00,02-08-2023 10:00,02-08-2023 10:30,2023-08-02,Lima,Books,99,5,Agent A,Sup 1,Mgr 1,0-30,Morning,1",
    "T8,Email,Returns,Refund,,O8,12-08-2023 09:00,13-08-2023 09:00,13-08-2023 09:45,2023-08-13,Quito,Books,5,,Agent A,Sup 9,Mgr 1,0-30,Morning,3",
]

LOAD_1 = dt.datetime(2023, 8, 31, 10, 0)
LOAD_2 = dt.datetime(2023, 9, 1, 10, 0)


def lines_frame(spark, records: list[str], file_name: str = "export.csv"):
    rows = [(file_name, i + 1, r) for i, r in enumerate(records)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def staging_frame(spark, records: list[str], load_time: dt.datetime):
    """Staging rows from CSV records, parsed with the library's parser."""
    parsed = parsed_records(lines_frame(spark, records))
    return parsed.select(*STAGING_TEXT_FIELDS, "row_number", wall_time(load_time).alias("load_timestamp"))


def raw_rows(spark, rows: list[dict], load_time: dt.datetime):
    """Staging rows from dicts of field values (missing fields NULL)."""
    out = [tuple(r.get(c) for c in STAGING_TEXT_FIELDS) + (r.get("row_number"), load_time) for r in rows]
    return spark.createDataFrame(out, STAGING)
