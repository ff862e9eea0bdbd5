"""Jobs: each public function takes (spark, folder) where `folder` holds the
landing tables as `<name>.parquet`, and returns the job's result DataFrame."""
