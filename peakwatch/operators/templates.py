"""Execution of user-supplied Spark SQL templates against a table chosen by the job."""

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

DATA_PLACEHOLDER = "{data}"


def run_template(
    sql_text: str, df: DataFrame, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run a SQL template in which ``{data}`` refers to ``df`` and ``:name`` to a named parameter.

    Spark binds both, so paths and values are never interpolated into the SQL text.
    """
    if DATA_PLACEHOLDER not in sql_text:
        raise ValueError(f"the SQL text must read from {DATA_PLACEHOLDER}")
    escaped_parts = (
        part.replace("{", "{{").replace("}", "}}")
        for part in sql_text.split(DATA_PLACEHOLDER)
    )
    try:
        return df.sparkSession.sql(
            DATA_PLACEHOLDER.join(escaped_parts), args=dict(parameters or {}), data=df
        )
    except AnalysisException as error:
        if error.getCondition() != "UNBOUND_SQL_PARAMETER":
            raise
        name = error.getMessageParameters()["name"]
        raise ValueError(f"SQL parameter :{name} was given no value") from error
