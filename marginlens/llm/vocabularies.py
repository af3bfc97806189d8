"""Load tokenizer files on the driver and broadcast them to the executors."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

from pyspark.sql import SparkSession

Encoder = TypeVar("Encoder")


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return str(Path(directory) / name)


def broadcast_encoder(
    spark: SparkSession, path: str, encoder_factory: Callable[[str], Encoder]
) -> Callable[[], Encoder]:
    """Return a function that tasks call to get an encoder, built lazily from the file's text by ``encoder_factory``.

    The file is broadcast, as its size does not depend on the data. A Python worker reuses a broadcast value across
    the tasks of a stage, so the encoder and its caches are reused too.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        cache = broadcast.value
        if "encoder" not in cache:
            cache["encoder"] = encoder_factory(cache["definition"])
        return cache["encoder"]

    return get_encoder
