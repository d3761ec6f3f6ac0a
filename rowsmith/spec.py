"""The table contract shared by every operator."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class TableSpec:
    """Shape and value rules of a labelled pixel table.

    width: number of feature cells a well-formed line carries.
    labels: the allowed class labels.
    lo, hi: inclusive range of a valid pixel value.
    image_shape: how a flat feature vector is viewed as an image (row-major).
    """

    width: int = 784
    labels: tuple[int, ...] = tuple(range(10))
    lo: float = 0.0
    hi: float = 255.0
    image_shape: tuple[int, int] = (28, 28)

    @property
    def num_classes(self) -> int:
        return len(self.labels)


DEFAULT_SPEC = TableSpec()
