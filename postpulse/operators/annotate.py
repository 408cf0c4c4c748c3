"""Annotate posts with a Python text model."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postpulse.functions.text import TERM_PATTERN, flatten_newlines
from postpulse.operators.posts import filter_non_null_text
from postpulse.runtime import ship_package

# A model takes one text and returns its annotations, each with a value per output column.
TextModel = Callable[[str], Iterable[Sequence]]

CAPITALISED_NAME_SCHEMA = "pos INT, surface STRING, n_terms INT"
MENTION_SCHEMA = "pos INT, entity STRING, entity_type STRING, sentiment DOUBLE"

_MAX_LOADED_MODELS = 2
_loaded_models: dict[str, TextModel] = {}


def annotate(
    posts: DataFrame,
    load_model: Callable[[], TextModel],
    schema: str,
    key: Sequence[str] = ("arrival_id",),
) -> DataFrame:
    """Return one row per annotation, with the ``key`` columns followed by the ``schema`` columns.

    Newlines are flattened before the model is applied. ``load_model`` runs once per Python worker,
    which caches the model across tasks. Only the key and text are sent from the JVM, in Arrow
    batches.
    """
    ship_package(posts.sparkSession)
    texts = filter_non_null_text(posts).select(
        *key, flatten_newlines("text").alias("text")
    )
    annotation_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(annotation_schema)
    model_id = uuid.uuid4().hex

    def annotate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _annotate_batch(
                batch, _cached_model(model_id, load_model), arrow_schema
            )

    output_schema = StructType([*texts.drop("text").schema, *annotation_schema])
    return texts.mapInArrow(annotate_batches, output_schema)


def _cached_model(model_id: str, load_model: Callable[[], TextModel]) -> TextModel:
    if model_id not in _loaded_models:
        if len(_loaded_models) == _MAX_LOADED_MODELS:
            del _loaded_models[next(iter(_loaded_models))]
        _loaded_models[model_id] = load_model()
    return _loaded_models[model_id]


def _annotate_batch(
    batch: pa.RecordBatch, model: TextModel, schema: pa.Schema
) -> pa.RecordBatch:
    row_indices, annotations = [], []
    for row_index, text in enumerate(batch["text"].to_pylist()):
        for annotation in model(text):
            row_indices.append(row_index)
            annotations.append(annotation)
    result = batch.drop_columns(["text"]).take(pa.array(row_indices, pa.int64()))
    for field_index, field in enumerate(schema):
        result = result.append_column(
            field, pa.array([row[field_index] for row in annotations], field.type)
        )
    return result


def capitalised_names() -> TextModel:
    """Build a :data:`CAPITALISED_NAME_SCHEMA` model for runs of two or more capitalised terms."""
    term_pattern = regex.compile(TERM_PATTERN)
    name_pattern = regex.compile(
        r"(?<![\p{L}\p{N}])\p{Lu}[\p{L}\p{N}]*(?: \p{Lu}[\p{L}\p{N}]*)+"
    )

    def find_names(text: str) -> Iterator[tuple[int, str, int]]:
        pos = scan_offset = 0
        for match in name_pattern.finditer(text):
            pos += len(term_pattern.findall(text, scan_offset, match.start()))
            scan_offset = match.start()
            yield pos, match[0], match[0].count(" ") + 1

    return find_names
