"""End-to-end jobs. Each public function takes ``(spark, data_dir)`` — the folder
holding the gateway's log tables — and returns the job's result DataFrame.
Jobs that also write tables take the output folder as an extra argument or
place their tables in a fresh folder under the session's shared work root.
"""
