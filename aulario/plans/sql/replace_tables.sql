SELECT * FROM final_dataset
