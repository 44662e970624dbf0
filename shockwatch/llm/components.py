"""Connected components of documents given as links, with their steps kept in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shockwatch.llm.common import written
from shockwatch.operators import components


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (a, b): the smallest node it is connected with."""
    return components.connected_components(links, written)
