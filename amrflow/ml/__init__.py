"""MLlib learners, feature selection, cross-validated search and tree attributions.

Feature vectors are 0/1 gene flags over the sorted gene universe, built with
``array_to_vector`` from each sample's gene set.  Selection and scaling are
always fitted on the training part of a fold only, then applied to the held
out part, so no statistic leaks from validation or test rows.
"""
