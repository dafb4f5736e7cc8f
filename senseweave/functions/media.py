"""Helpers for file extensions, MIME types and data URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from senseweave.functions.columns import ColumnOrName, as_column

# File extensions supported by each producer.
EXTENSIONS = {
    "vision": ("jpg", "jpeg", "png", "webp"),
    "audio": ("mp3", "wav", "m4a", "flac", "ogg"),
}
# Extensions that match their MIME subtype.
_IMAGE_SUBTYPES = ("png", "webp", "gif", "bmp", "tiff", "heic")


def file_extension(path: ColumnOrName) -> Column:
    """Return the lowercase extension; null if the name's last dot is leading or trailing."""
    return F.nullif(F.lower(F.regexp_extract(path, r"[^/]\.([^./]++)\z", 1)), F.lit(""))


def media_status(modality: ColumnOrName, path: ColumnOrName) -> Column:
    """Classify a file as ``accepted``, ``subfolder`` or ``unsupported`` by path, not content."""
    extension = file_extension(path)
    status = F.when(as_column(path).contains("/"), "subfolder")
    for name, extensions in EXTENSIONS.items():
        is_supported = (as_column(modality) == name) & extension.isin(*extensions)
        status = status.when(is_supported, "accepted")
    return status.otherwise("unsupported")


def image_mime_type(path: ColumnOrName) -> Column:
    """Infer an image's MIME type from its extension, defaulting to JPEG."""
    extension = file_extension(path)
    subtype = F.when(extension.isin(*_IMAGE_SUBTYPES), extension).otherwise("jpeg")
    return F.concat(F.lit("image/"), subtype)


def image_data_url(path: ColumnOrName, content: ColumnOrName) -> Column:
    """Encode an image as a base64 data URL, removing the line breaks that Spark's encoder adds."""
    encoded = F.replace(F.base64(content), F.lit("\r\n"))
    return F.concat(F.lit("data:"), image_mime_type(path), F.lit(";base64,"), encoded)
