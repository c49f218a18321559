"""Company ownership analysis: ultimate holders, control, beneficial owners and cross-holdings."""
