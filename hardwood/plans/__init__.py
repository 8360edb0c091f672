"""Plans: staging, marts, checks and analyses as functions of DataFrames."""
