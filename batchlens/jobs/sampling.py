"""Job that samples records from text files."""

from pyspark.sql import SparkSession

from batchlens.operators.malformed import OnMalformed
from batchlens.operators.records import parse_keyed_records
from batchlens.operators.sampling import DEFAULT_FRACTION, bernoulli_sample
from batchlens.sources.files import require_path_absent
from batchlens.sources.text import read_lines
from batchlens.sources.tuples import write_tuples


def sample_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    fraction: float = DEFAULT_FRACTION,
    seed: int | None = None,
    on_malformed: OnMalformed = "fail",
) -> None:
    """Write a random sample of comma-separated records as ``(key,payload)`` lines.

    Each line is sampled independently. The payload keeps its leading comma, so ``S1,a,b`` becomes
    ``(S1,,a,b)``. Lines with nothing after that comma are never included.
    """
    require_path_absent(spark, output_path)
    records = parse_keyed_records(read_lines(spark, input_path), on_malformed)
    write_tuples(bernoulli_sample(records, fraction, seed), output_path)
