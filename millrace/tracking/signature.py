"""Model signatures: input and output schemas, with validation before scoring."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import column, require_columns
from millrace.functions.numbers import parse_as
from millrace.persistence import Saved
from millrace.sources.delimited import DelimitedFiles, Field

# Maps each target type to the types that can be losslessly upcast to it.
NARROWER_TYPES = {
    "int": ("tinyint", "smallint"),
    "bigint": ("tinyint", "smallint", "int"),
    "double": ("tinyint", "smallint", "int", "float"),
}


@dataclass(frozen=True)
class Signature(Saved):
    """The names and data types of a model's input and output columns."""

    inputs: Mapping[str, str]
    outputs: Mapping[str, str]

    @classmethod
    def of(cls, rows: DataFrame, inputs: Sequence[str], **outputs: str) -> "Signature":
        """Create a signature, inferring the types of ``inputs`` from the training data."""
        require_columns(rows, inputs, "input column")
        dtypes = dict(rows.dtypes)
        return cls({name: dtypes[name] for name in inputs}, outputs)

    def conform(self, rows: DataFrame) -> list[Column]:
        """Return the input columns in signature order, cast to their declared types.

        Works on batch and streaming DataFrames. Extra columns are ignored. A missing input column
        or an incompatible type raises an error.
        """
        require_columns(rows, self.inputs, "input column")
        dtypes = dict(rows.dtypes)
        for name, expected in self.inputs.items():
            if dtypes[name] not in (
                expected,
                "void",
                *NARROWER_TYPES.get(expected, ()),
            ):
                raise ValueError(
                    f"input column {name} is {dtypes[name]}, not {expected}"
                )
        return [
            column(name).cast(expected).alias(name)
            for name, expected in self.inputs.items()
        ]

    def check_files(self, files: DelimitedFiles) -> DataFrame:
        """Return a validation ``verdict`` per file and input: 'missing', 'wrong_type' or 'ok'.

        Empty fields and malformed records are tolerated. A file is accepted if all inputs are 'ok'.
        """
        fields = {
            f"input_{index}": Field(name) for index, name in enumerate(self.inputs)
        }
        invalid_counts = (
            F.count_if(F.col(field).isNotNull() & parse_as(field, data_type).isNull())
            for field, data_type in zip(fields, self.inputs.values())
        )
        counts_df = (
            files.records(fields)
            .groupBy("file_path")
            .agg(F.array(*invalid_counts).alias("bad"))
        )

        def validate_input(name: Column, index: Column) -> Column:
            invalid_count = F.coalesce(F.get("bad", index), F.lit(0))
            type_status = F.when(invalid_count > 0, "wrong_type").otherwise("ok")
            status = F.when(F.array_contains("names", name), type_status).otherwise(
                "missing"
            )
            return F.struct(
                name.alias("input_name"),
                invalid_count.alias("bad_values"),
                status.alias("verdict"),
            )

        results_df = files.headers.join(counts_df, "file_path", "left").select(
            "file_path",
            F.transform(F.lit(list(self.inputs)), validate_input).alias("findings"),
        )
        is_valid = F.forall("findings", lambda result: result.verdict == "ok")
        return results_df.select(
            "file_path", F.inline("findings"), is_valid.alias("file_accepted")
        )
