"""JSON text as it arrives from the curriculum API.

Values land as text exactly as received: key order, spacing and escapes vary,
numbers may be quoted, and a few values are truncated.  These expressions
validate, canonicalise and read that text without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that reads as an integer, quoted or not, once a JSON leaf is taken as a string.
INTEGER_TEXT = r"^-?[0-9]+\z"

# Payload shapes.  Leaves are read as strings and cast afterwards, so a quoted
# number and a bare one read the same and a bad value never nulls its record.
FIELDS_OF_STUDY = "array<struct<ap_isu_id:string,year:string,qualification:string>>"
PLAN_PROGRAMS = ("array<struct<id:string,discipline_code:string,title:string,"
                 "description:string,status:string>>")
EDITOR = ("struct<id:string,username:string,first_name:string,last_name:string,"
          "email:string,isu_number:string>")
UNIT_PROGRAM = f"struct<id:string,title:string,discipline_code:string,editors:array<{EDITOR}>>"
PLAN_DETAIL = ("struct<id:string,ap_isu_id:string,on_check:string,laboriousness:string,"
               "academic_plan_in_field_of_study:string>")
PLAN_DETAIL_FIELDS = ("array<struct<ap_isu_id:string,year:string,qualification:string,"
                      "title:string,field_of_study:string>>")
ASSESSMENT = ("struct<id:string,type:string,name:string,description:string,check_point:string,"
              "deadline:string,semester:string,min:variant,max:variant,descipline_sections:string,"
              "evaluation_criteria:string,wp_id:string>")
ASSESSMENT_PAGE = f"struct<count:string,results:array<{ASSESSMENT}>>"
MARKUP = ("struct<id:string,title:string,discipline_code:string,prerequisites:string,"
          "outcomes:string>")
MARKUP_ITEMS = "array<struct<item:struct<id:string>>>"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parsed(c) -> Column:
    """The text as a VARIANT, NULL when it is NULL or isn't one complete JSON value.

    The parser stops after the first value, so the text is parsed as the first
    of two elements.  Only if it is one value does the second, a hash of the
    text, end up in its place.
    """
    c = _col(c)
    mark = F.hex(F.xxhash64(c))
    both = F.try_parse_json(F.concat(F.lit("["), c, F.lit(',"'), mark, F.lit('"]')))
    return F.when(F.try_variant_get(both, "$[1]", "string") == mark, F.try_variant_get(both, "$[0]", "variant"))


_JSON_BLANKS = " \t\n\r"


def _trimmed(c: Column) -> Column:
    return F.btrim(c, F.lit(_JSON_BLANKS))


def _first_char(c: Column) -> Column:
    return F.substring(_trimmed(c), 1, 1)


def is_valid_json(c, variant: Column | None = None) -> Column:
    """True when the text is one complete JSON value; NULL for NULL text.
    ``variant`` is the parsed text, if there is one already."""
    c = _col(c)
    return F.when(c.isNotNull(), (parsed(c) if variant is None else variant).isNotNull())


def is_json_array(c) -> Column:
    c = _col(c)
    return _first_char(c) == "["


def is_json_object(c) -> Column:
    c = _col(c)
    return _first_char(c) == "{"


def canonical(variant: Column) -> Column:
    """Canonical JSON text of a parsed value: keys sorted, no white space,
    escapes resolved.  Two texts are equal as JSON values exactly when their
    canonical texts are equal."""
    return F.to_json(variant)


def as_integer(c) -> Column:
    """Integer text (quoted or not) as a bigint; anything else is NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def as_int(c) -> Column:
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


def elements(c, schema: str) -> Column:
    """Elements of a JSON array text, NULL unless the text is an array."""
    c = _col(c)
    return F.when(is_json_array(c), F.from_json(c, schema))


def object_fields(c, schema: str) -> Column:
    """Fields of a JSON object text, NULL unless the text is an object."""
    c = _col(c)
    return F.when(is_json_object(c), F.from_json(c, schema))
