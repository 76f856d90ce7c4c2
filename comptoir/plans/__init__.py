"""Plans: the cleaning, star, profiling, report and refresh jobs composed from operators."""
