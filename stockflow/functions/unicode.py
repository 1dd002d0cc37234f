"""Unicode normalization, for which Spark has no built-in function."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def fold_text(text: Column | str) -> Column:
    """Normalize text to lowercase NFKD, removing accents, vowel points and symbols such as trademark signs."""

    @F.arrow_udf(StringType())
    def fold_text_udf(texts: pa.Array) -> pa.Array:
        decomposed = pc.utf8_normalize(
            pc.replace_substring_regex(texts, r"\p{So}", ""), "NFKD"
        )
        return pc.utf8_lower(pc.replace_substring_regex(decomposed, r"\p{M}", ""))

    return fold_text_udf(text)
