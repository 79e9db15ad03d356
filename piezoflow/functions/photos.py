"""Photo payload helpers: base64 validation and decoding, file names and URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Public address the stored photos are served from, and the path prefix.
PHOTO_BASE_URL = "http://fotos.exemplo.invalid:3001"
PHOTO_PATH = "/ver-fotos/"
FILE_SUFFIX = ".jpg"

# Standard or URL-safe base64 letters, optionally followed by '=' padding.
BASE64_PATTERN = r"^[A-Za-z0-9+/_-]*={0,2}\z"


def decode_base64(text: Column) -> Column:
    """Bytes of a standard or URL-safe base64 string, padding optional; null
    when the text has any other character (white space, a data-URI prefix)
    or cannot be decoded."""
    standard = F.translate(text, "-_", "+/")
    return F.when(text.rlike(BASE64_PATTERN), F.try_to_binary(standard, F.lit("base64")))


def photo_file_name(photo_id: Column) -> Column:
    """Stored file name of a photo id: the id as it is, plus '.jpg'."""
    return F.concat(photo_id, F.lit(FILE_SUFFIX))


def photo_url(photo_id: Column, base_url: str = PHOTO_BASE_URL) -> Column:
    """Public URL of a stored photo."""
    return F.concat(F.lit(base_url + PHOTO_PATH), photo_file_name(photo_id))


def photo_id_of_file(file_name: Column) -> Column:
    """Photo id of a catalogued file name: the name without its final '.jpg'."""
    return F.regexp_replace(file_name, r"\.jpg$", "")
