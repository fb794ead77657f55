"""Query plans: the mart, its reports, checks and refresh jobs."""
