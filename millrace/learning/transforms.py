"""User-defined transforms that convert batches of stored rows to arrays for training workers."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class ArrayField(NamedTuple):
    """Schema of one transform output: its name, NumPy dtype and per-example shape."""

    name: str
    dtype: str
    shape: tuple[int, ...] = ()


@dataclass(frozen=True)
class BatchTransform:
    """Applies a function to a batch and returns only the declared fields, in declaration order.

    Raises ``ValueError`` if a field is missing, has the wrong dtype or shape, or does not have
    exactly one example per input row.
    """

    function: Callable[[pa.Table | pa.RecordBatch], Mapping[str, np.ndarray]]
    fields: Sequence[ArrayField]

    def __call__(self, batch: pa.Table | pa.RecordBatch) -> dict[str, np.ndarray]:
        outputs = self.function(batch)
        for name, dtype, shape in self.fields:
            expected = np.dtype(dtype), (batch.num_rows, *shape)
            actual = (
                (outputs[name].dtype, outputs[name].shape)
                if name in outputs
                else "missing"
            )
            if actual != expected:
                raise ValueError(
                    f"field {name} is declared as {expected}, but is {actual}"
                )
        return {field.name: outputs[field.name] for field in self.fields}
