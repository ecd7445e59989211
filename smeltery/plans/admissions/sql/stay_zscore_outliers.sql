SELECT duration_of_stay, z_score FROM {{stay_z_scores}} WHERE abs(z_score) > 3
