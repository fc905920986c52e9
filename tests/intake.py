"""Small intake tables built inside tests."""

import datetime as dt
import json

from currant.sources.intake import SCHEMAS


def ts(text):
    return dt.datetime.fromisoformat(text)


def frame(spark, name, rows):
    """An intake table from dicts; missing columns are NULL."""
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def js(value):
    return json.dumps(value, ensure_ascii=False)
