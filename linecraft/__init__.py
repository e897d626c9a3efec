"""linecraft: batch and streaming text-file analytics on Spark DataFrames.

Word counts, inverted indexes, exact line deduplication and globally
numbered sorts over folders of text files or over landed line tables,
written as plain DataFrame programs that Catalyst plans and a cluster runs.
"""

__version__ = "0.1.0"
