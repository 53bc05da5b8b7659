"""Training-data operators over text and vector tables.

Each module holds one operator with its own general interface;
:mod:`ledgermatch.llm.jobs` applies them to a folder of Parquet tables.
Operators take and return DataFrames, keep every input row unless removing
rows is their purpose, and stage what they read twice as Parquet under the
session's shared work folder.
"""
