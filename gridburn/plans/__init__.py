"""End-to-end batch jobs.

Every job takes a SparkSession and the input table directory and returns its result as a DataFrame.
Jobs that write output also take `out_dir`. Pass the same directory again to resume an interrupted
run, or omit it to create a new directory under `spark.checkpoint.dir`.
"""
