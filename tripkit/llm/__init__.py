"""Operations that prepare text for language-model training.

Each module holds one operator with a general interface (DataFrames in,
DataFrame out) and the job that applies it to a folder of tables. Nothing
outside this subpackage imports it.
"""
