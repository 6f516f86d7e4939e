"""Operations that prepare text corpora for language-model training.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and any
further columns) and returns a DataFrame.  Nothing outside this package imports
it, so an installation that only reports payroll can leave it out.
"""
