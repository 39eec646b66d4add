"""The trip warehouse expressed with the generic operators: specifications,
layer builds, refresh jobs and reports."""
